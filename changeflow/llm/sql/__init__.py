"""Brute-force DuckDB reference SQL defining the expected results of some corpus queries."""

from pathlib import Path


def expected_sql(name: str) -> str:
    """Load the reference SQL for the query `name`."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
