"""Queries that run each operator on its full table with production settings. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    substring_index,
    transform,
)

from changeflow.llm import recipe
from changeflow.llm.embedding_dedup import VectorSimilarity, find_near_duplicate_vectors
from changeflow.llm.licenses import scan_licenses
from changeflow.llm.mixing import mix_sources
from changeflow.llm.packing import pack_pieces
from changeflow.llm.recipe import table
from changeflow.llm.search import top_k_search
from changeflow.llm.secrets import (
    SECRET_PATTERNS,
    find_secrets,
    generate_training_tokens,
    train_secret_model,
)
from changeflow.llm.text_dedup import find_near_duplicate_groups
from changeflow.llm.toxicity import score_toxicity
from changeflow.llm.url_filter import (
    build_domain_links,
    filter_urls,
    extract_hyperlinks,
    count_pages_by_host,
    rank_hosts,
)
from changeflow.llm.warc import read_archives, write_archives
from changeflow.storage import materialize, scratch_path


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at its original size with more even source shares, returning one row per sample."""
    mixed = mix_sources(table(spark, data_dir, "documents"), recipe.MIX_TARGET)
    return mixed.select("doc_id", "source", "epoch", "source_weight", "mix_position")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, find the top 20 other vectors by inner product, with a quantization step of 1/64."""
    embeddings = table(spark, data_dir, "embeddings")
    return top_k_search(
        embeddings.where(col("vec_id") % 20 == 0), embeddings, k=20, scale=64
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of full pattern matches, plus all spans including model detections."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = find_secrets(
        documents,
        train_secret_model(generate_training_tokens(documents)),
        whole_matches=True,
    )
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching rule, falling back to its host's trust and distrust scores."""
    pages = table(spark, data_dir, "pages")
    hosts = materialize(count_pages_by_host(pages))
    ranked_hosts = rank_hosts(
        extract_hyperlinks(pages).union(build_domain_links(hosts)),
        recipe.select_seed_hosts(hosts),
    )
    verdicts = filter_urls(
        pages.select("page_id", "url"), ranked_hosts, recipe.URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected license (if any), all matches as `license:scope`, and its canonical digest."""
    scanned = scan_licenses(table(spark, data_dir, "documents"))
    matches = array_join(
        transform("matches", lambda match: concat_ws(":", match.license, match.scope)),
        ",",
    )
    return scanned.select("doc_id", "license", matches.alias("matches"), "digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its toxic sentence spans as `start:end`.

    The model is trained without the held-out labels.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, recipe.build_toxicity_model(documents, data_dir))
    sentence_spans = transform(
        "toxic_sentences", lambda span: concat_ws(":", span.start, span.end)
    )
    return scored.select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(sentence_spans, ",").alias("toxic_sentences"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `target`, with revisit records for duplicate payloads, and read them back."""
    target = target or scratch_path(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), target, min_revisit_bytes=0)
    records = read_archives(spark, target, strict=True)
    unprefixed_digest = substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    return records.select(
        "page_id", "payload_bytes", unprefixed_digest, "record_type", "refers_to"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's packed sequence id and offset, with a checksum of its token ids."""
    pieces = recipe.build_token_pieces(
        table(spark, data_dir, "documents"), tokenizer_dir
    )
    with_checksums = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(with_checksums, recipe.CONTEXT_WINDOW)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its component, and whether deduplication keeps it."""
    embeddings = table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(
        embeddings, VectorSimilarity(threshold=0.93), within="label"
    )
