"""Reference DuckDB SQL that defines the expected results of the shop's queries, independently of the Spark code.

Each `AREA/NAME.sql` file holds one SELECT over the shop's tables. A `-- uses: a, b` comment lists the
files in `common/` that it depends on as common table expressions (CTEs).
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_expected_sql(name: str) -> str:
    """Load the reference SQL for the query `name`, including its CTEs."""
    (path,) = _PLANS_DIR.glob(f"*/{name}.sql")
    return prepend_ctes(path.read_text())


def prepend_ctes(select: str) -> str:
    """Prepend the CTEs that a SELECT depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if name not in ctes:
                body = (_PLANS_DIR / "common" / f"{name}.sql").read_text()
                collect_ctes(body)
                ctes[name] = body

    collect_ctes(select)
    if not ctes:
        return select
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{select})"
