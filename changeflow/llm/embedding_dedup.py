"""Near-duplicate embedding clustering using multiprobe cross-polytope LSH, with every link verified.

Links are counted without materializing the full edge list. Identical vectors are deduplicated first.
Each bucket is then compared in bounded tiles, and each tile emits per-vector link counts and a
spanning forest. By the triangle inequality, vectors within half the threshold angle of a centroid are
all linked, so a large dense cluster (a "cloud") is counted as a clique without pairwise comparisons.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from changeflow.llm.cross_polytope import CrossPolytopeHash, normalize_rows
from changeflow.llm.support.arrays import to_list_array, to_padded_matrix
from changeflow.llm.support.buckets import (
    iter_tiles,
    get_tile_pairs,
    filter_candidate_buckets,
    assign_tiles,
)
from changeflow.llm.support.components import connected_components, find_component_roots
from changeflow.llm.support.frames import (
    join_skewed_groups,
    materialize_and_clean_up,
    repartition_if_small,
)
from changeflow.storage import materialize

_MAX_COMPONENTS_IN_MEMORY = 1 << 17
_MIN_CLOUD_SAMPLES = 4
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class VectorSimilarity:
    """Similarity threshold and search settings for near-duplicate detection.

    Vectors are linked when their cosine similarity, in double precision, is at least `threshold`. The
    LSH is tuned to find a pair at the threshold with probability `recall`, and closer pairs with higher
    probability. Dense clusters are detected from a sample of `sample_rows` vectors; missing one slows
    the job but loses no links. A tile has about `block_rows` rows and as many columns.
    """

    threshold: float = 0.93
    recall: float = 0.999
    probes: int = 4
    seed: int = 0
    sample_rows: int = 2048
    block_rows: int = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    similarity: VectorSimilarity = VectorSimilarity(),
    *,
    within: str | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns a materialized DataFrame with one row per integer id: `id_col`, `n_links`, `component_id`
    (the smallest id in the component) and `kept`.

    Only vectors of equal length are compared and, if `within` names a column, only those with equal,
    non-null values in it. Vectors that are null, empty or zero, or contain null or non-finite elements,
    have no links. Rows with a null id are dropped, and duplicate ids count once. Other columns are
    ignored, and empty input returns no rows.
    """
    input_df = embeddings.select(
        col(id_col).cast("bigint").alias("id"),
        col(vector_col).alias("vector"),
        (col(within) if within else lit(0)).alias("label"),
    )
    is_valid = (
        isnotnull("label")
        & forall("vector", lambda x: F.abs(x) < math.inf)
        & exists("vector", lambda x: x != 0)
    )
    content = struct(
        concat_ws(
            ":", *(F.hex(xxhash64(lit(salt), "label", "vector")) for salt in (0, 1))
        ).alias("digest"),
        xxhash64("label", size("vector")).alias("space"),
        "vector",
    )

    def compute_components() -> DataFrame:
        by_id = (
            input_df.where("id IS NOT NULL")
            .groupBy("id")
            .agg(F.min(when(is_valid, content)).alias("content"))
        )
        vectors = materialize(by_id.select("id", "content.*"))
        valid_vectors = vectors.where("digest IS NOT NULL")
        distinct_vectors = valid_vectors.groupBy("digest", "space").agg(
            F.min("id").alias("id"),
            F.count("*").alias("size"),
            first("vector").alias("vector"),
        )
        components = materialize(_link(materialize(distinct_vectors), similarity))
        linked = join_skewed_groups(
            valid_vectors.select("id", "digest"), components, ["digest"], "id"
        ).select("id", "n_links", "root")
        all_rows = linked.union(
            vectors.where("digest IS NULL").selectExpr("id", "0L", "id")
        )
        is_representative = (col("id") == col("root")).alias("kept")
        return all_rows.select(
            col("id").alias(id_col),
            "n_links",
            col("root").alias("component_id"),
            is_representative,
        )

    return materialize_and_clean_up(embeddings.sparkSession, compute_components)


def _link(distinct_vectors: DataFrame, similarity: VectorSimilarity) -> DataFrame:
    """Compute `n_links` and the component `root` per `digest`. Both apply to each of the vector's `size` copies."""
    count, dimensions = distinct_vectors.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    lsh = CrossPolytopeHash.tuned(
        count,
        dimensions,
        similarity.threshold,
        similarity.recall,
        similarity.probes,
        similarity.seed,
    )
    sample = (
        distinct_vectors.orderBy(xxhash64("id"))
        .limit(similarity.sample_rows)
        .select("space", "vector")
        .toArrow()
    )
    assign_buckets = partial(
        _assign_buckets,
        lsh,
        _Clouds.found_in(sample, dimensions, similarity.threshold),
        dimensions,
    )
    schema = "id bigint, size bigint, space bigint, clique bigint, keys array<bigint>"
    bucketed = materialize(
        repartition_if_small(distinct_vectors).mapInArrow(assign_buckets, schema)
    )

    group = when(isnull("clique"), xxhash64("id")).otherwise(
        xxhash64(lit("clique"), "clique")
    )
    probes = bucketed.select(
        "id", "space", group.alias("group"), explode("keys").alias("key")
    )
    candidates = filter_candidate_buckets(
        probes.select("id", "group", xxhash64("space", "key").alias("bucket"))
    )
    tiled = assign_tiles(
        candidates.withColumn("cost", lit(1)),
        distinct_vectors.drop("digest"),
        similarity.block_rows,
    )
    compare_tiles = partial(_compare_tile_vectors, similarity.threshold, dimensions)
    tile_links = materialize(
        tiled.mapInArrow(compare_tiles, "id bigint, root bigint, links bigint")
    )

    clique_members = bucketed.where("clique IS NOT NULL")
    # Safe to broadcast: there are fewer cliques than sampled rows.
    cliques = clique_members.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("size").alias("clique_size")
    )
    clique_members = clique_members.select("id", "clique").join(
        broadcast(cliques), "clique"
    )
    roots = connected_components(
        tile_links.select("id", "root").union(clique_members.select("id", "root"))
    )
    link_counts = tile_links.groupBy("id").agg(F.sum("links").alias("links"))
    joined = (
        distinct_vectors.join(link_counts, "id", "left")
        .join(clique_members.drop("root"), "id", "left")
        .join(roots, "id", "left")
    )
    n_links = coalesce("links", lit(0)) + coalesce("clique_size", "size") - 1
    return joined.select(
        "digest", "size", n_links.alias("n_links"), coalesce("root", "id").alias("root")
    )


@dataclass(frozen=True)
class _Clouds:
    """Dense clusters: their centroids, the space of each, and the minimum cosine for clique membership."""

    centres: np.ndarray
    spaces: np.ndarray
    min_cosine: float

    @classmethod
    def found_in(cls, sample: pa.Table, dimensions: int, threshold: float) -> "_Clouds":
        """Cluster the sample greedily: use the largest neighbourhood's mean as a centroid, remove it, and repeat."""
        unit_vectors = normalize_rows(
            to_padded_matrix(sample["vector"].combine_chunks(), dimensions, np.float64)
        )
        spaces = sample["space"].to_numpy()
        adjacency = (
            unit_vectors @ unit_vectors.T >= max(threshold, _ROUNDING_MARGIN)
        ) & (spaces[:, None] == spaces)
        unassigned = np.ones(len(unit_vectors), bool)
        cluster_sums = []
        leaders = []
        for leader in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            if (
                in_cluster := adjacency[leader] & unassigned
            ).sum() >= _MIN_CLOUD_SAMPLES:
                cluster_sums.append(unit_vectors[in_cluster].sum(axis=0))
                leaders.append(leader)
                unassigned &= ~in_cluster
        half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
        return cls(
            normalize_rows(np.reshape(cluster_sums, (-1, dimensions))),
            spaces[leaders],
            half_angle_cosine,
        )

    def cliques(self, unit_vectors: np.ndarray, spaces: np.ndarray) -> pa.Array:
        """Return the index of the first clique containing each vector, or null if there is none."""
        is_member = (unit_vectors @ self.centres.T >= self.min_cosine) & (
            spaces[:, None] == self.spaces
        )
        return pa.array(
            np.count_nonzero(is_member.cumsum(axis=1) == 0, axis=1),
            pa.int64(),
            ~is_member.any(axis=1),
        )


def _assign_buckets(
    lsh: CrossPolytopeHash,
    clouds: _Clouds,
    dimensions: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(_MAX_COMPONENTS_IN_MEMORY // max(dimensions, 64), 1)
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        unit_vectors = normalize_rows(
            to_padded_matrix(chunk["vector"], dimensions, np.float64)
        )
        keys = lsh.buckets(unit_vectors)
        new_columns = {
            "clique": clouds.cliques(unit_vectors, chunk["space"].to_numpy()),
            "keys": to_list_array(np.full(len(keys), keys.shape[1]), keys.ravel()),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("id", "size", "space")} | new_columns
        )


def _compare_tile_vectors(
    threshold: float, dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked vector's link count (including copies) and smallest reachable id within each tile."""
    for tile in iter_tiles(batches):
        rows, columns, pair_mask = get_tile_pairs(tile)
        if not pair_mask.any():
            continue
        ids, sizes, spaces = (tile[name].to_numpy() for name in ("id", "size", "space"))
        unit_vectors = normalize_rows(
            to_padded_matrix(tile["vector"], dimensions, np.float64)
        )
        is_linked = (
            pair_mask
            & (unit_vectors[rows] @ unit_vectors[columns].T >= threshold)
            & (spaces[rows, None] == spaces[columns])
        )
        if is_linked.any():
            link_counts = np.zeros(len(tile), np.int64)
            link_counts[rows] += is_linked @ sizes[columns]
            link_counts[columns] += sizes[rows] @ is_linked
            left, right = np.nonzero(is_linked)
            roots = ids[find_component_roots(len(tile), rows[left], columns[right])]
            yield pa.record_batch(
                {"id": ids, "root": roots, "links": link_counts}
            ).filter(link_counts > 0)
