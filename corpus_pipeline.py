"""A five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, struct

from changeflow.llm import recipe
from changeflow.llm.mixing import mix_sources
from changeflow.llm.packing import pack_pieces
from changeflow.llm.secrets import (
    generate_training_tokens,
    redact_secrets,
    train_secret_model,
)
from changeflow.llm.support.frames import materialize_and_clean_up
from changeflow.llm.text_dedup import drop_near_duplicates
from changeflow.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Other rows, including null and empty texts, are unchanged."""
    return drop_toxic(docs, recipe.build_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster.

    Blank texts form a single cluster. Rows with a null text or ID are retained.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. All rows are retained, and `n_chars` is null for null text."""
    redacted_df = redact_secrets(
        docs, train_secret_model(generate_training_tokens(docs))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones by duplicating rows. Null is treated as a separate source."""
    nested_df = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    return mix_sources(nested_df, recipe.MIX_TARGET).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates and null texts. Return one row per piece with its token `ids`."""
    return pack_pieces(
        recipe.build_token_pieces(docs).withColumn("ids_crc32", crc32("ids")),
        recipe.CONTEXT_WINDOW,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in shared scratch storage.

    Extra columns pass through every stage except the last. An empty input table produces no pieces.
    """
    docs = recipe.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, lambda: stage(spark, docs, sf_dir))
    return docs
