"""Connected components of duplicate graphs, where most clusters are small or star-shaped."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantlytics.llm.arrays import coalesce_tables
from plantlytics.llm.frames import checkpoint_and_coalesce
from plantlytics.operators.components import connected_components

_COALESCE_BYTES = 16 << 20


def find_clusters(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for ``(source, node)`` edges, labeled by minimum node id.

    Each task first reduces size-bounded chunks of edges to star graphs, like a map-side combiner.
    If no stars share a node, they are the final components; otherwise label propagation merges them.
    """

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_tables(map(pa.table, batches), _COALESCE_BYTES):
            nodes, endpoints = np.unique(
                [chunk["source"], chunk["node"]], return_inverse=True
            )
            roots = union_find(np.arange(len(nodes)), *endpoints.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    edges, _ = checkpoint_and_coalesce(edges.select("source", "node"), least_tasks=1)
    stars, _ = checkpoint_and_coalesce(
        edges.mapInArrow(reduce_to_stars, "node long, component long")
    )
    if stars.groupBy("node").count().filter("count > 1").count():
        return connected_components(
            stars.withColumnRenamed("component", "source")
        ).drop("size")
    return stars


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``(left, right)`` pair and return every node's root, the lowest index in its set."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
