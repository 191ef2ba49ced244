"""Synthetic text generators and brute-force reference helpers for the corpus tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    id row size group root first draw block tokens score toxic key digest version host path rule verdict license
    epoch weight quota start offset sequence_id secrets vector floor payload content _salt _salts
""".split()


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random pronounceable pseudo-words."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    """Generate synthetic text in eight-word sentences."""
    words = generate_words(word_count, seed)
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, word_count, 8)
    )


def make_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return make_df(spark, list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' own, plus one with a dot in its name."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
            if name not in df.columns
        }
    )


def load_fixture_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a Parquet fixture table as a list of dictionaries."""
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
