"""Distributed connected components for link tables of any size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull

from changeflow.llm.support.arrays import rebatch_by_key
from changeflow.llm.support.frames import join_skewed_groups
from changeflow.storage import materialize

LINK_SCHEMA = "id bigint, root bigint"

_MAX_LINKS_IN_MEMORY = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each id in the undirected links (`id`, `root`) to the smallest id in its connected component.

    The result is materialized and has no row for the smallest id itself. Each iteration contracts the links
    within every task, then applies pointer jumping. A high-degree root's children are never gathered in one task.
    """
    pointers = materialize(
        links.select("id", "root").mapInArrow(_contract_links, LINK_SCHEMA)
    )
    while not (unconverged := materialize(_find_unconverged_nodes(pointers))).isEmpty():
        with_next_root = join_skewed_groups(
            pointers, unconverged, ["root"], "id", "left"
        )
        repartitioned = with_next_root.select(
            "id", coalesce("next", "root").alias("root")
        ).repartition("id")
        pointers = materialize(
            repartitioned.sortWithinPartitions("id").mapInArrow(
                _contract_links, LINK_SCHEMA
            )
        )
    return pointers


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given links between nodes 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _find_unconverged_nodes(pointers: DataFrame) -> DataFrame:
    """Return the ids that have multiple roots, or both a root and children, with their smallest root as `next`."""
    endpoints = pointers.selectExpr("stack(2, id, root, root, NULL) AS (root, next)")
    degrees = endpoints.groupBy("root").agg(
        F.min("next").alias("next"),
        count("next").alias("roots"),
        count_if(isnull("next")).alias("size"),
    )
    return degrees.where("roots > 1 OR (roots = 1 AND size > 0)").drop("roots")


def _contract_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for links in rebatch_by_key(batches, "id", _MAX_LINKS_IN_MEMORY):
        ids, endpoints = np.unique(
            np.concatenate([links["id"], links["root"]]), return_inverse=True
        )
        roots = ids[find_component_roots(len(ids), *np.split(endpoints, 2))]
        yield pa.record_batch({"id": ids[ids != roots], "root": roots[ids != roots]})
