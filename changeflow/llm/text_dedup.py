"""Near-duplicate text detection using LSH over DartMinHash signatures, with exact verification of every edge.

1. Deduplicate exact copies, keeping one representative of each text.
2. Compare each member of an LSH bucket with the bucket's first member. This connects even very large
   duplicate groups with about one comparison per member.
3. For buckets that still contain multiple groups, filter all cross-group pairs by signature in
   bounded tiles and verify the remaining candidates. No bucket is capped and no candidate is skipped.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from changeflow.llm.dart_minhash import (
    WeightedSet,
    build_shingle_set,
    compute_signatures,
    weighted_jaccard,
    hash_words,
)
from changeflow.llm.support.arrays import to_list_array, iter_text_slices
from changeflow.llm.support.buckets import (
    iter_tiles,
    get_tile_pairs,
    filter_candidate_buckets,
    assign_tiles,
)
from changeflow.llm.support.components import LINK_SCHEMA, connected_components
from changeflow.llm.support.frames import (
    broadcast_if_small,
    join_skewed_groups,
    materialize_and_clean_up,
    unpack_rows,
    repartition_if_small,
)
from changeflow.llm.support.memory import map_texts
from changeflow.storage import materialize

_MAX_SLICE_BYTES = 256 << 10
# Per-row overhead added to the word count, so the tile budget limits both row count and text size.
_ROW_COST = 2_000
_SCREENING_DEVIATIONS = 4
_ROUNDING_TOLERANCE = 1e-12
# A work unit is a small set of texts verified by one task. Each text is compared with its `partners`,
# which are earlier rows flagged as `wanted`.
_WORK_UNIT_SCHEMA = (
    "unit bigint, id bigint, group bigint, wanted boolean, partners array<bigint>"
)


@dataclass(frozen=True)
class TextSimilarity:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts match if the weighted Jaccard similarity of their lowercase shingles of `shingle_words`
    words is at least `threshold`. Shingles are weighted by 1 + ln(count), so repetition counts but a
    repeated line cannot dominate. The default bands detect a pair at similarity 0.8 with probability 0.9999.
    `block_rows` is the approximate limit on both the rows and the columns of a tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6
    seed: int = 0
    block_rows: int = 512


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: TextSimilarity = TextSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one materialized row per integer id, with `id_col`, `group_id` (the smallest id in its
    connected component) and `kept`.

    Texts shorter than one shingle match only if their words are identical, so all blank texts form one group.
    Null texts never match, and rows with a null id are dropped. Rows that share an id are treated as one
    document, using the text with the smallest hash. Other columns are ignored. Empty input returns no rows.
    """
    groups = _assign_duplicate_groups(documents, similarity, id_col, text_col)
    return groups.select(
        col("id").alias(id_col),
        "group_id",
        (col("id") == col("group_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: TextSimilarity = TextSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one unchanged row per group from `find_near_duplicate_groups`, plus all rows with a null id."""
    groups = _assign_duplicate_groups(documents, similarity, id_col, text_col)
    packed_df = documents.select(
        struct("*").alias("row"),
        col(id_col).cast("bigint").alias("id"),
        xxhash64(text_col).alias("version"),
    )
    deduped_df = packed_df.join(
        broadcast_if_small(groups.where("id != group_id OR rows > 1").select("id")),
        "id",
        "anti",
    )
    duplicate_ids = groups.where("id = group_id AND rows > 1").select("id", "version")
    if not duplicate_ids.isEmpty():
        deduped_df = deduped_df.unionByName(
            packed_df.join(
                broadcast_if_small(duplicate_ids), ["id", "version"]
            ).dropDuplicates(["id"])
        )
    return unpack_rows(deduped_df)


def _assign_duplicate_groups(
    documents: DataFrame, similarity: TextSimilarity, id_col: str, text_col: str
) -> DataFrame:
    """Return the `group_id`, row count (`rows`) and hash of the selected text (`version`) for each `id`."""
    texts = documents.select(
        col(id_col).cast("bigint").alias("id"),
        col(text_col).cast("string").alias("text"),
    )
    texts = texts.where("id IS NOT NULL").withColumn("version", xxhash64("text"))

    def compute_groups() -> DataFrame:
        schema = (
            "id bigint, version bigint, digest binary, signature binary, cost bigint"
        )
        signatures_df = _deduplicate_with_count(
            map_texts(
                repartition_if_small(texts),
                partial(_compute_batch_signatures, similarity),
                schema,
            ),
            "id",
            "rows",
        )
        non_null_df = signatures_df.where("digest IS NOT NULL").drop("rows")
        distinct_df = _deduplicate_with_count(non_null_df, "digest", "size")
        representatives = distinct_df.where("size > 1").select(
            "digest", "size", col("id").alias("root")
        )
        exact_edges = join_skewed_groups(
            non_null_df, representatives, ["digest"], "id"
        ).select("id", "root")
        components = broadcast_if_small(
            _find_duplicate_components(distinct_df, texts, exact_edges, similarity)
        )
        group_id = coalesce("root", "id").alias("group_id")
        return signatures_df.join(components, "id", "left").select(
            "id", "version", "rows", group_id
        )

    return materialize_and_clean_up(documents.sparkSession, compute_groups)


def _deduplicate_with_count(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Materialize the minimum row per `key_col`, with the key's row count in `count_col`."""
    value_cols = [name for name in df.columns if name != key_col]
    deduped_df = df.groupBy(key_col).agg(
        F.min(struct(*value_cols)).alias("first"), count("*").alias(count_col)
    )
    return materialize(deduped_df.select(key_col, "first.*", count_col))


def _find_duplicate_components(
    distinct_df: DataFrame,
    texts: DataFrame,
    exact_edges: DataFrame,
    similarity: TextSimilarity,
) -> DataFrame:
    """Find connected components over `exact_edges` and the verified near-duplicate edges within `distinct_df`."""
    width = similarity.band_width
    bands = [
        substring("signature", band_index * width + 1, width)
        for band_index in range(similarity.bands)
    ]
    bucket_keys = [
        xxhash64(lit(band_index), band) for band_index, band in enumerate(bands)
    ]
    members = filter_candidate_buckets(
        distinct_df.select("id", "cost", explode(array(*bucket_keys)).alias("bucket"))
    )
    candidate_keys = materialize(
        distinct_df.select("id", "version").join(members.select("id").distinct(), "id")
    )
    candidates = texts.join(
        broadcast_if_small(candidate_keys), ["id", "version"], "semi"
    ).dropDuplicates(["id", "version"])
    candidates = materialize(candidates.drop("version"))

    def verify_work_units(work_units: DataFrame) -> DataFrame:
        sorted_df = (
            work_units.join(candidates, "id")
            .repartition("unit")
            .sortWithinPartitions("unit", "id")
        )
        # Materialize the edges so downstream processing does not need a second Python worker per task.
        return materialize(
            map_texts(sorted_df, partial(_verify_candidates, similarity), LINK_SCHEMA)
        )

    components = connected_components(
        verify_work_units(_build_star_work_units(members, similarity)).unionByName(
            exact_edges
        )
    )
    grouped_df = members.join(components, "id", "left").select(
        "bucket", "id", "cost", coalesce("root", "id").alias("group")
    )
    tiled_df = assign_tiles(
        materialize(grouped_df),
        distinct_df.select("id", "signature"),
        similarity.block_rows * _ROW_COST,
    )
    cross_group_edges = verify_work_units(
        tiled_df.mapInArrow(partial(_filter_candidates, similarity), _WORK_UNIT_SCHEMA)
    )
    return (
        components
        if cross_group_edges.isEmpty()
        else connected_components(components.unionByName(cross_group_edges))
    )


def _build_star_work_units(members: DataFrame, similarity: TextSimilarity) -> DataFrame:
    """Build work units that compare each member with its bucket's first member, salting large buckets."""
    pairs = (
        members.where("id != first")
        .groupBy("first", "id")
        .agg(F.max("size").alias("size"))
    )
    salt = pmod(xxhash64("id"), ceil(col("size") * 8 / similarity.block_rows))
    salted_pairs = pairs.select(xxhash64("first", salt).alias("unit"), "first", "id")
    endpoints = salted_pairs.selectExpr(
        "unit",
        "stack(2, first, true, array()::array<bigint>, id, false, array(first)) AS (id, wanted, partners)",
    )
    return endpoints.dropDuplicates(["unit", "id"]).withColumn("group", col("id"))


def _compute_batch_signatures(
    similarity: TextSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        hashed_texts = hash_words(batch["text"])
        shingle_sets = [
            build_shingle_set(words, similarity.shingle_words) for words in hashed_texts
        ]
        signatures = compute_signatures(
            shingle_sets, similarity.bands * similarity.band_width, similarity.seed
        )
        is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "version": batch["version"],
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(words.tobytes()) for words in hashed_texts],
                    pa.binary(),
                    is_null,
                ),
                "signature": [signature.tobytes() for signature in signatures],
                "cost": [len(words) + _ROW_COST for words in hashed_texts],
            }
        )


def _filter_candidates(
    similarity: TextSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a work unit per tile from the pairs whose signatures are similar enough to need verification."""
    num_hashes = similarity.bands * similarity.band_width
    threshold = similarity.threshold
    min_matches = num_hashes * threshold - _SCREENING_DEVIATIONS * math.sqrt(
        num_hashes * threshold * (1 - threshold)
    )
    for tile in iter_tiles(batches):
        rows, columns, pair_mask = get_tile_pairs(tile)
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint8
        ).reshape(len(tile), num_hashes)
        is_candidate = np.zeros((len(tile), len(tile)), bool)
        for row, row_mask in zip(rows, pair_mask):
            partner_indices = columns[row_mask]
            is_candidate[row, partner_indices] = (
                np.count_nonzero(signatures[partner_indices] == signatures[row], axis=1)
                >= min_matches
            )
        is_candidate = np.tril(is_candidate | is_candidate.T)
        if (is_partner := is_candidate.any(axis=0)).any():
            partners = to_list_array(
                is_candidate.sum(axis=1), tile["id"].take(np.nonzero(is_candidate)[1])
            )
            work_unit = {
                "unit": tile["tile"],
                "id": tile["id"],
                "group": tile["group"],
                "wanted": is_partner,
            }
            yield pa.record_batch(work_unit | {"partners": partners}).filter(
                is_partner | is_candidate.any(axis=1)
            )


def _verify_candidates(
    similarity: TextSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        (row, build_shingle_set(words, similarity.shingle_words))
        for batch in _slice_batches(batches)
        for row, words in zip(
            batch.drop_columns("text").to_pylist(), hash_words(batch["text"])
        )
    )
    for _, work_unit in groupby(members, lambda member: member[0]["unit"]):
        if edges := list(
            _find_spanning_links(work_unit, similarity.threshold - _ROUNDING_TOLERANCE)
        ):
            yield pa.record_batch(list(zip(*edges)), ["id", "root"])


def _find_spanning_links(
    work_unit: Iterable[tuple[dict, WeightedSet]], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the edges that merge a work unit's groups, using union-find.

    Partners are compared in batches of increasing size and skipped once connected.
    """
    partner_cache: dict[int, tuple[int, WeightedSet]] = {}
    parents: dict[int, int] = {}

    def find(group: int) -> int:
        while (parent := parents.get(group, group)) != group:
            parents[group] = parents.get(parent, parent)
            group = parent
        return group

    for row, shingles in work_unit:
        pending, batch_size = row["partners"], 1
        while pending := [
            partner
            for partner in pending
            if find(partner_cache[partner][0]) != find(row["group"])
        ]:
            batch, pending, batch_size = (
                pending[:batch_size],
                pending[batch_size:],
                8 * batch_size,
            )
            for partner, score in zip(
                batch,
                weighted_jaccard(
                    shingles, [partner_cache[partner][1] for partner in batch]
                ),
            ):
                if score >= threshold and (root := find(row["group"])) != (
                    partner_root := find(partner_cache[partner][0])
                ):
                    parents[root] = partner_root
                    yield row["id"], partner
        if row["wanted"]:
            partner_cache[row["id"]] = row["group"], shingles


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], _MAX_SLICE_BYTES)
    )
