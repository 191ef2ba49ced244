"""Exact top-k inner-product search by distributed histogram selection.

Queries and corpus are hash-partitioned into blocks, and each pair of blocks forms a tile that one task
scores with a matrix multiplication. The score matrix is never materialized. Each pass merges the
tiles' score histograms per query and narrows the range containing its kth score by a factor of 256.
Once that score is known exactly, a final pass uses it as a threshold to filter candidates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from changeflow.llm.support.arrays import to_padded_matrix
from changeflow.storage import materialize

_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_MAX_SCORES_IN_MEMORY = 1 << 19
_MAX_SQUARED_NORM = 2.0**61


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    scale: float = 2**20,
    exclude_self: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` highest-scoring corpus rows per query as `query_id`, `rank`, `id_col`, `score`.

    Each component x is quantized to floor(`scale` * x), so scores are exact integers, reproducible
    across passes and machines. Ties are broken by ascending id. With `exclude_self`, the corpus row
    with the query's own id is excluded.

    Rows are dropped if the id or vector is null, if a component is null or not finite, or if the
    quantized vector could overflow 64-bit scores (a squared norm of 2^61 or more). Vectors with fewer
    dimensions are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest
    quantized vector. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus = (
        materialize(_quantize_vectors(df, id_col, vector_col, scale))
        for df in (queries, corpus)
    )
    (query_blocks, query_norm), (corpus_blocks, corpus_norm) = (
        _get_block_count_and_norm_bound(df, block_rows) for df in (queries, corpus)
    )
    score_bound = query_norm * corpus_norm
    grid = _ScoreGrid(query_blocks, corpus_blocks, score_bound, exclude_self)

    # Invariant: at the start of each pass, the query's kth score is in [floor, floor + (256 << shift)).
    queries = queries.withColumn("floor", lit(-score_bound).cast("bigint"))
    for shift in reversed(range(0, (2 * score_bound).bit_length(), _BIN_BITS)):
        histogram_df = grid.scan(
            queries,
            corpus,
            partial(_compute_score_histogram, k, shift),
            "id bigint, edge bigint, count bigint",
        )
        joined_df = queries.join(_find_kth_bin(histogram_df, k), "id", "left")
        queries = materialize(
            joined_df.select("id", "vector", coalesce("edge", "floor").alias("floor"))
        )

    candidates_df = grid.scan(
        queries,
        corpus,
        partial(_select_top_k_candidates, k),
        "query_id bigint, id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    ).where(col("rank") <= k)


@dataclass(frozen=True)
class _ScoreBatch:
    """Scores for a batch of queries against one corpus block sorted by id.

    `excess` is the score minus the query's lower bound in `floors`, or -1 for excluded pairs.
    """

    query_ids: np.ndarray
    floors: np.ndarray
    corpus_ids: np.ndarray
    excess: np.ndarray


@dataclass(frozen=True)
class _ScoreGrid:
    """Tiled layout of the query-by-corpus score matrix. No score exceeds `bound` in absolute value."""

    query_blocks: int
    corpus_blocks: int
    bound: int
    exclude_self: bool

    def scan(
        self,
        queries: DataFrame,
        corpus: DataFrame,
        process_batch: Callable[[_ScoreBatch], dict],
        schema: str,
    ) -> DataFrame:
        """Score every tile, apply `process_batch` to each score batch and return the combined output."""

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            other_block_col: str,
            num_other_blocks: int,
        ):
            bucketed_df = df.withColumn(
                block_col, pmod(xxhash64("id"), lit(num_blocks)).cast("int")
            )
            replicated_df = bucketed_df.withColumn(
                other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
            )
            return replicated_df.drop("squared_norm").groupBy(
                "query_block", "corpus_block"
            )

        def process_tile(query_rows: pa.Table, corpus_rows: pa.Table) -> pa.Table:
            return pa.concat_tables(
                pa.table(process_batch(batch))
                for batch in self._strips(query_rows, corpus_rows)
            )

        grouped_queries = group_by_tile(
            queries,
            "query_block",
            self.query_blocks,
            "corpus_block",
            self.corpus_blocks,
        )
        grouped_corpus = group_by_tile(
            corpus, "corpus_block", self.corpus_blocks, "query_block", self.query_blocks
        )
        return grouped_queries.cogroup(grouped_corpus).applyInArrow(
            process_tile, schema
        )

    def _strips(self, queries: pa.Table, corpus: pa.Table) -> Iterator[_ScoreBatch]:
        corpus = corpus.sort_by("id")
        vectors = [table["vector"].combine_chunks() for table in (queries, corpus)]
        max_dim = max(
            array.value_lengths().to_numpy().max(initial=0) for array in vectors
        )
        # Use the fastest dtype that represents every partial sum exactly.
        dtype = (
            np.float32
            if self.bound < 2**24
            else np.float64 if self.bound < 2**53 else np.int64
        )
        query_matrix, corpus_matrix = (
            to_padded_matrix(array, max_dim, dtype) for array in vectors
        )
        query_ids = queries["id"].to_numpy()
        lower_bounds = queries["floor"].to_numpy()
        corpus_ids = corpus["id"].to_numpy()

        batch_size = max(_MAX_SCORES_IN_MEMORY // max(len(corpus), 1), 1)
        for start in range(0, max(len(queries), 1), batch_size):
            rows = slice(start, start + batch_size)
            excess = (query_matrix[rows] @ corpus_matrix.T).astype(
                np.int64
            ) - lower_bounds[rows, None]
            if self.exclude_self:
                excess[query_ids[rows, None] == corpus_ids] = -1
            yield _ScoreBatch(query_ids[rows], lower_bounds[rows], corpus_ids, excess)


def _compute_score_histogram(k: int, shift: int, strip: _ScoreBatch) -> dict:
    """Count scores per query and bin, keyed by the bin's lower `edge`. The top bin has no upper limit.

    Bins with at least k of this tile's scores above them cannot contain the global kth score and are pruned.
    """
    num_queries = len(strip.query_ids)
    slots_per_query = _BINS + 1
    flat_indices = (
        np.clip(strip.excess >> shift, -1, _BINS - 1)
        + (np.arange(num_queries) * slots_per_query + 1)[:, None]
    )
    counts = np.bincount(
        flat_indices.ravel(), minlength=num_queries * slots_per_query
    ).reshape(num_queries, slots_per_query)[:, 1:]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (counts_above < k))
    return {
        "id": strip.query_ids[rows],
        "edge": strip.floors[rows] + (bins << shift),
        "count": counts[rows, bins],
    }


def _find_kth_bin(histogram_df: DataFrame, k: int) -> DataFrame:
    """Return the lower edge of the bin containing each query's kth score, for queries with at least k scores."""
    merged_df = histogram_df.groupBy("id", "edge").agg(F.sum("count").alias("count"))
    cumulative_df = merged_df.withColumn(
        "reached", F.sum("count").over(Window.partitionBy("id").orderBy(desc("edge")))
    )
    return (
        cumulative_df.where(col("reached") >= k)
        .groupBy("id")
        .agg(F.max("edge").alias("edge"))
    )


def _select_top_k_candidates(k: int, strip: _ScoreBatch) -> dict:
    """Select candidates scoring at or above each query's kth score.

    Ties at that score are limited to the k smallest ids, since no others can rank in the top k.
    """
    is_tied = strip.excess == 0
    rows, columns = np.nonzero(
        (strip.excess > 0) | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= k))
    )
    scores = strip.excess[rows, columns] + strip.floors[rows]
    return {
        "query_id": strip.query_ids[rows],
        "id": strip.corpus_ids[columns],
        "score": scores,
    }


def _quantize_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: float
) -> DataFrame:
    vectors_df = df.select(
        col(id_col).cast("bigint").alias("id"),
        col(vector_col).cast("array<double>").alias("v"),
    )
    valid_df = vectors_df.where(
        isnotnull("id") & forall("v", lambda x: F.abs(x) < math.inf)
    )
    deduplicated_df = valid_df.groupBy("id").agg(
        F.min(transform("v", lambda x: floor(x * scale))).alias("vector")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return deduplicated_df.withColumn("squared_norm", squared_norm).where(
        col("squared_norm") < _MAX_SQUARED_NORM
    )


def _get_block_count_and_norm_bound(df: DataFrame, block_rows: int) -> tuple[int, int]:
    """Return the number of blocks for `df` and a strict integer upper bound on its vector norms."""
    row_count, max_squared_norm = df.agg(count("*"), F.max("squared_norm")).first()
    return (
        max(math.ceil(row_count / block_rows), 1),
        math.ceil(math.sqrt(max_squared_norm or 0)) + 1,
    )
