"""Temperature mixing: resample a corpus so that its sources share a token budget more evenly.

A source's weight is its token share raised to an exponent, then normalized. The exponent is found by
bisection. Sampling is quota-based to avoid random sampling error: a source's documents are hashed
into blocks, and each epoch reads the blocks in a new shuffled order until the quota is reached.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from changeflow.llm.support.frames import join_skewed_groups, unpack_rows
from changeflow.storage import materialize

_BISECTION_STEPS = 50
_BLOCK_KEYS = ["source", "block"]


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, repetition limit and token budget for a mix.

    The target entropy of the weights is `entropy_bits` if set; otherwise `flatten` interpolates between
    the entropy of the natural mix (0) and the uniform mix (1). The repetition limit takes precedence:
    no source is read more than `max_epochs` times. `budget_tokens` defaults to the size of the corpus.
    """

    flatten: float = 0.8
    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None


def solve_exponent(sources_by_size: Mapping[int, int], target: MixTarget) -> float:
    """Find the exponent from 0 (uniform) to 1 (natural) that best meets the target within its repetition limit.

    `sources_by_size` maps each positive token count to the number of sources of that size.
    """
    if not sources_by_size:
        return 1.0
    sizes, counts = np.array(sorted(sources_by_size.items()), dtype=float).T
    shares = sizes / (sizes @ counts)
    corpus_epochs = (target.budget_tokens or sizes @ counts) / (sizes @ counts)
    if corpus_epochs > target.max_epochs:
        raise ValueError(
            f"the budget takes {corpus_epochs:.2f} epochs of the whole corpus, more than max_epochs"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ counts)

    def compute_entropy(exponent: float) -> float:
        return (
            -(compute_weights(exponent) * np.log2(compute_weights(exponent))) @ counts
        )

    target_entropy = target.entropy_bits
    if target_entropy is None:
        target_entropy = compute_entropy(1) + target.flatten * (
            compute_entropy(0) - compute_entropy(1)
        )

    def is_within_limits(exponent: float) -> bool:
        return (
            compute_entropy(exponent) <= target_entropy
            and corpus_epochs * (compute_weights(exponent) / shares).max()
            <= target.max_epochs
        )

    return _bisect_threshold(is_within_limits)


def compute_source_weights(source_totals: DataFrame, target: MixTarget) -> DataFrame:
    """Add `exponent`, `weight` and a token `quota` to a materialized DataFrame with one `tokens` total per source.

    Sources without tokens are dropped. Only the distinct sizes are collected to the driver: a corpus
    of T tokens has fewer than sqrt(2T) of them, regardless of the number of sources.
    """
    source_totals = source_totals.where("tokens > 0")
    sources_by_size = dict(source_totals.groupBy("tokens").count().collect())
    exponent = solve_exponent(sources_by_size, target)
    budget = target.budget_tokens or sum(
        size * count for size, count in sources_by_size.items()
    )
    normalizer = math.fsum(
        size**exponent * count for size, count in sources_by_size.items()
    )
    weight = try_divide(F.pow("tokens", exponent), lit(normalizer))
    quota = F.round(weight * budget).cast("bigint")
    return source_totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    tokens: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Resample the corpus, returning one row each time a document is sampled, with three added columns.

    `epoch` numbers a document's repeats from 0, `source_weight` is its source's weight, and sorting by
    `mix_position` (0 to 1) interleaves the sources according to their weights. Each source meets its
    quota to within half a document. `tokens` gives a document's size and defaults to its word count.

    A null source is treated as a separate source. Null and empty texts count as zero tokens and are
    sampled with their block, but a source with no tokens is never sampled. Rows with duplicate ids count
    separately and are sampled together; rows with a null id are hashed by their text. The added columns
    overwrite any of the same name. Empty input returns no rows. The result does not depend on partitioning.
    """
    token_count = regexp_count(text_col, lit(r"\S+")) if tokens is None else tokens
    keyed = documents.select(
        struct("*").alias("row"),
        to_json(array(source_col)).alias("source"),
        xxhash64(lit(seed), id_col, when(isnull(id_col), col(text_col))).alias("draw"),
        greatest(token_count.cast("bigint"), lit(0)).alias("tokens"),
    )
    doc_sizes = materialize(keyed.drop("row"))
    source_totals = materialize(
        doc_sizes.groupBy("source").agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("rows")
        )
    )

    # The square root keeps both the blocks per source and the documents per block small.
    num_blocks = math.isqrt(source_totals.agg(F.max("rows")).first()[0] or 1)
    block = pmod("draw", lit(num_blocks))
    schedule = _build_sampling_schedule(
        doc_sizes.withColumn("block", block),
        compute_source_weights(source_totals, target),
        seed,
    )

    candidates = join_skewed_groups(
        keyed.drop("tokens").withColumn("block", block), schedule, _BLOCK_KEYS, "draw"
    )
    sampled = candidates.where(
        col("whole") | (_shuffled_position() <= col("last_turn"))
    )
    offset = col("start") + (_shuffled_position() / 2.0**64 + 0.5) * col("block_tokens")
    position = least(offset / col("quota"), lit(1.0))
    return unpack_rows(
        sampled, epoch=col("epoch"), source_weight=col("weight"), mix_position=position
    )


def _build_sampling_schedule(
    doc_sizes: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """Build a materialized schedule with one row per sampled block and epoch.

    The block that crosses a source's quota has `whole` set to false and is only sampled up to the
    shuffled position `last_turn`.
    """
    blocks = doc_sizes.groupBy(*_BLOCK_KEYS).agg(
        F.sum("tokens").alias("block_tokens"), F.count("*").alias("size")
    )
    epochs = sequence(lit(0), expr("(quota - 1) div tokens").cast("int"))
    block_epochs = blocks.join(weights.where("quota > 0"), "source").withColumn(
        "epoch", explode(epochs)
    )
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        xxhash64(lit(seed), "epoch", *_BLOCK_KEYS), "block"
    )
    end_offset = col("epoch") * col("tokens") + F.sum("block_tokens").over(epoch_window)
    with_offsets = block_epochs.withColumns(
        {"start": end_offset - col("block_tokens"), "whole": end_offset <= col("quota")}
    )
    schedule = materialize(
        with_offsets.where("whole OR start < quota").drop("tokens", "rows", "exponent")
    )

    partial_blocks = schedule.where("NOT whole").selectExpr(
        *_BLOCK_KEYS, "epoch", "size", "quota - start AS room"
    )
    candidates = join_skewed_groups(doc_sizes, partial_blocks, _BLOCK_KEYS, "draw")
    tokens_by_position = candidates.groupBy(
        *_BLOCK_KEYS, "epoch", "room", _shuffled_position().alias("turn")
    ).agg(F.sum("tokens").alias("tokens"))
    midpoint = (
        F.sum("tokens").over(Window.partitionBy(*_BLOCK_KEYS).orderBy("turn"))
        - col("tokens") / 2
    )
    within_quota = tokens_by_position.withColumn("middle", midpoint).where(
        "middle <= room"
    )
    cutoffs = within_quota.groupBy(*_BLOCK_KEYS, "epoch").agg(
        F.max("turn").alias("last_turn")
    )
    return materialize(schedule.join(cutoffs, [*_BLOCK_KEYS, "epoch"], "left"))


def _shuffled_position() -> Column:
    """Return a document's pseudorandom sort key within its block, which changes each epoch."""
    return xxhash64("draw", "epoch")


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Find the smallest value in [0, 1] that satisfies a monotone predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
