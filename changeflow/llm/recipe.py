"""Production settings for the corpus jobs, shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, crc32, desc, lit, split

from changeflow.llm.mixing import MixTarget
from changeflow.llm.packing import tokenize_and_split_documents
from changeflow.llm.toxicity import ToxicityModel, train_toxicity_model
from changeflow.llm.url_filter import ALLOW, BLOCK, UrlRule

MIX_TARGET = MixTarget(flatten=0.8, max_epochs=2.0)

CONTEXT_WINDOW = 4096
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Hosts with any of these words in their name are blocked seeds. The largest remaining hosts are trusted seeds.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)
NUM_TRUSTED_SEEDS = 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout split used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def build_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `documents`, excluding the held-out labels."""
    return train_toxicity_model(
        documents, table(documents.sparkSession, data_dir, "labels").where(~held_out())
    )


def build_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit the context window. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    return tokenize_and_split_documents(
        documents, str(path), CONTEXT_WINDOW, END_OF_DOCUMENT_ID
    )


def select_seed_hosts(hosts: DataFrame) -> DataFrame:
    """Select seeds (`host`, `verdict`) by host name and page count (`size`) for a crawl without curated lists."""
    is_blocked = arrays_overlap(split("host", "[^a-z]+"), lit(list(BLOCKED_HOST_WORDS)))
    trusted = (
        hosts.where(~is_blocked & (col("host") != ""))
        .orderBy(desc("size"), "host")
        .limit(NUM_TRUSTED_SEEDS)
    )
    blocked = hosts.where(is_blocked).select("host", lit(BLOCK).alias("verdict"))
    return blocked.union(trusted.select("host", lit(ALLOW)))
