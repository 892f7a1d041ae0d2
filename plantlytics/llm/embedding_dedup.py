"""Near-duplicate detection for embeddings, using an exact epsilon grid order join.

Unit vectors with cosine similarity of at least c are within epsilon = sqrt(2 - 2c) of each other,
including in any projection. Vectors are sorted by their cell in a grid of that width over the top
principal components. Two intervals of this sequence are joined by recursive splitting, and are
pruned as soon as their bounding boxes are more than epsilon apart (Böhm, Braunmüller, Krebs
and Kriegel, "Epsilon Grid Order", 2001).

Spark runs the recursion down to block pairs, and each task continues it locally. Tasks emit counts
and a spanning forest instead of pairs, so a large cluster of near-duplicates adds no extra rows.

Pruning depends on the data. If the variance is not concentrated in a few dimensions, as with
random directions, nearly all blocks are compared and the cost is quadratic in the row count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.llm.arrays import (
    make_sliced_arrow_udf,
    flatten_lists,
    build_list_array,
)
from plantlytics.llm.clusters import find_clusters, union_find
from plantlytics.llm.frames import (
    checkpoint_and_coalesce,
    get_shuffle_partitions,
    make_temp_column_names,
    join_as_struct,
)
from plantlytics.operators.joins import join_lookup, union_all

_FAN_OUT = 16
_PAIRS_PER_TASK = 8
# Tolerance so that rounding error never prunes bounding boxes that are within epsilon.
_ROUNDING_MARGIN = 1e-9
# Tolerance for single-precision error that could underestimate the cosine upper bound.
_SCREEN_MARGIN = 1e-3


@dataclass(frozen=True)
class GridConfig:
    """Similarity join settings. Only ``min_cosine``, the inclusive threshold, affects the result.

    The grid has up to ``dimensions`` axes. Each task joins two blocks of up to ``block_numbers``
    vector components each, and compares intervals of up to ``leaf_rows`` by matrix multiplication.
    """

    min_cosine: float = 0.95
    dimensions: int = 23
    block_numbers: int = 1 << 22
    leaf_rows: int = 512

    @property
    def epsilon(self) -> float:
        """The maximum Euclidean distance between matching unit vectors."""
        return sqrt(max(2 - 2 * self.min_cosine, 0) + _ROUNDING_MARGIN)

    def block_rows(self, num_vectors: int, dim: int, cores: int) -> int:
        """Return the most vectors that fit in a block while leaving a block pair or two per core.

        A block is shuffled once per pair it is in, so doubling its size halves the shuffle volume.
        """
        return max(
            min(ceil(num_vectors / (2 * sqrt(cores))), self.block_numbers // dim), 1
        )


def cluster_embeddings(df: DataFrame, config: GridConfig = GridConfig()) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the minimum ``vec_id`` in the cluster) and ``kept``.

    Cosine similarity uses double precision. An ``embedding`` that is null, empty or zero, or has a
    null or non-finite element, matches nothing, and vectors of different dimensions never match.
    Duplicate rows match each other. Null ids are ignored when labeling clusters, so a cluster with
    only null ids has a null ``component_id``. A row is kept if its id equals its ``component_id``.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    distinct_vectors, _ = checkpoint_and_coalesce(
        df.filter(is_valid)
        .groupBy(vector.alias("vector"))
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest_id"))
        .withColumn("node", F.monotonically_increasing_id()),
        numbers=F.sum(F.size("vector")),
    )
    dim_counts = (
        distinct_vectors.groupBy(F.size("vector")).count().filter("count > 1").collect()
    )
    edges = [
        _similarity_join(
            distinct_vectors.filter(F.size("vector") == dim), dim, num_vectors, config
        )
        for dim, num_vectors in dim_counts
    ]
    empty_edges = distinct_vectors.selectExpr(
        "node", "node AS source", "copies AS links"
    ).limit(0)
    edges, _ = checkpoint_and_coalesce(union_all(empty_edges, *edges))

    nodes = distinct_vectors.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    nodes = nodes.join(find_clusters(edges), "node", "left").selectExpr(
        "vector AS key",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
        "lowest_id",
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("lowest_id").alias("component_id")
    )
    [match_col] = make_temp_column_names(df, "found")
    return (
        join_as_struct(
            df, vector, join_lookup(nodes, component_ids, ["component"]), match_col
        )
        .withColumn("n_links", F.coalesce(F.col(match_col)["n_links"], F.lit(0)))
        .withColumn(
            "component_id", F.coalesce(F.col(match_col)["component_id"], "vec_id")
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        .drop(match_col)
    )


def _similarity_join(
    vectors: DataFrame, dim: int, num_vectors: int, config: GridConfig
) -> DataFrame:
    """Return ``(node, source, links)`` edges, where ``links`` is a partial match count for ``node``."""
    axes = compute_principal_axes(vectors, dim, config.dimensions)
    block_rows = config.block_rows(
        num_vectors, dim, vectors.sparkSession.sparkContext.defaultParallelism
    )
    blocks = build_ordered_blocks(vectors, axes, config, block_rows)
    pairs, num_pairs = find_candidate_block_pairs(
        blocks, ceil(num_vectors / block_rows), config
    )

    def join_blocks(pair: pa.Table) -> pa.Table:
        return _find_block_edges(pair.sort_by("block"), axes, config)

    num_partitions = max(
        ceil(num_pairs / _PAIRS_PER_TASK), get_shuffle_partitions(vectors)
    )
    # Replicate each block to its pairs and partition by pair, so no task gets all pairs of a block.
    edges = (
        pairs.withColumn("block", F.explode(F.array_distinct(F.array("a", "b"))))
        .join(blocks.drop("low", "high"), "block")
        .repartition(num_partitions, "a", "b")
        .groupBy("a", "b")
        .applyInArrow(join_blocks, "node long, source long, links long")
    )
    return edges.groupBy("node", "source").agg(F.sum("links").alias("links"))


def compute_principal_axes(vectors: DataFrame, dim: int, num_axes: int) -> np.ndarray:
    """Return the top principal axes of the normalized vectors as columns, by decreasing variance."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.insert(
                _to_unit_vectors(flatten_lists(batch["vector"])[1], dim), 0, 1, axis=1
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.flatnonzero(moments), "value": moments[moments != 0]}
        )

    partial_moments = vectors.select("vector").mapInArrow(
        compute_moments, "cell long, value double"
    )
    cells, values = partial_moments.groupBy("cell").sum("value").toArrow().columns
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[cells.to_numpy()] = values.to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes].copy()


def build_ordered_blocks(
    vectors: DataFrame, axes: np.ndarray, config: GridConfig, block_rows: int
) -> DataFrame:
    """Pack vectors in grid order into numbered blocks, each with a ``low``/``high`` bounding box."""
    dim, num_axes = axes.shape

    def compute_grid_cells(embeddings: pa.Array) -> pa.Array:
        cells = np.floor(
            _to_unit_vectors(flatten_lists(embeddings)[1], dim) @ axes / config.epsilon
        ).astype(np.int32)
        return build_list_array(
            np.arange(len(embeddings) + 1) * num_axes, cells.ravel()
        )

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank").combine_chunks()
        _, values = flatten_lists(table["vector"].chunk(0))
        projected = _to_unit_vectors(values, dim) @ axes
        list_columns = {
            "low": projected.min(axis=0),
            "high": projected.max(axis=0),
            "nodes": table["node"].chunk(0),
            "copies": table["copies"].chunk(0),
        }
        packed = {
            name: build_list_array(np.array([0, len(items)]), items)
            for name, items in list_columns.items()
        }
        return pa.table(
            {
                "block": table["block"][:1],
                **packed,
                "vectors": [_downcast_and_serialize(values)],
            }
        )

    # The generated id holds the partition id in its upper bits and the row index in the lower 33.
    ordered, _ = checkpoint_and_coalesce(
        vectors.withColumn(
            "cell", make_sliced_arrow_udf(compute_grid_cells, "array<int>")("vector")
        )
        .repartitionByRange("cell", "node")
        .sortWithinPartitions("cell", "node")
        .select(
            "node", "copies", "vector", F.monotonically_increasing_id().alias("id")
        ),
        numbers=F.count("*") * dim,
    )
    ordered = ordered.withColumn("part", F.shiftright("id", 33))
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        ordered.groupBy("part").count().select("part", offset.alias("before"))
    )
    ranked = ordered.join(F.broadcast(partition_offsets), "part")
    ranked = ranked.withColumn("rank", F.expr("before + id - shiftleft(part, 33)"))
    box_schema = "block long, low array<double>, high array<double>"
    blocks = (
        ranked.withColumn("block", F.expr(f"rank div {block_rows}"))
        .groupBy("block")
        .applyInArrow(
            pack_block,
            f"{box_schema}, nodes array<long>, copies array<long>, vectors binary",
        )
    )
    return checkpoint_and_coalesce(blocks, numbers=F.sum(F.size("nodes")) * dim)[0]


def find_candidate_block_pairs(
    blocks: DataFrame, num_blocks: int, config: GridConfig
) -> tuple[DataFrame, int]:
    """Return the block pairs ``a <= b`` that cannot be pruned, and their count.

    The recursion starts with the whole sequence paired with itself. Each level splits the remaining
    interval pairs and prunes those whose bounding boxes are more than epsilon apart.
    """
    boxes = blocks.selectExpr(
        "block", "posexplode(arrays_zip(low, high)) AS (axis, box)"
    )
    boxes, _ = checkpoint_and_coalesce(boxes.select("block", "axis", "box.*"))
    pairs = blocks.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    width = _FAN_OUT
    while width < num_blocks:
        width *= _FAN_OUT

    def explode_children(side: str) -> Column:
        return F.explode(
            F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
        )

    gaps_sql = (
        "zip_with(one, other, (p, q) -> greatest(p.low - q.high, q.low - p.high, 0))"
    )
    distance = F.expr(
        f"sqrt(aggregate({gaps_sql}, 0d, (total, gap) -> total + gap * gap))"
    )
    while width := width // _FAN_OUT:
        intervals = (
            boxes.groupBy(F.expr(f"block div {width} AS number"), "axis")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .groupBy("number")
            .agg(F.sort_array(F.collect_list(F.struct("axis", "low", "high"))))
        )
        child_pairs = (
            pairs.withColumn("a", explode_children("a"))
            .withColumn("b", explode_children("b"))
            .filter("a <= b")
        )
        child_pairs = child_pairs.join(intervals.toDF("a", "one"), "a").join(
            intervals.toDF("b", "other"), "b"
        )
        pairs, metrics = checkpoint_and_coalesce(
            child_pairs.filter(distance <= config.epsilon).select("a", "b")
        )
    return pairs, metrics["rows"]


def _downcast_and_serialize(values: np.ndarray) -> bytes:
    """Serialize values as float32 if the cast is lossless, otherwise as float64."""
    with np.errstate(over="ignore"):
        downcast = values.astype("<f4")
    return (downcast if (downcast == values).all() else values.astype("<f8")).tobytes()


def _to_unit_vectors(values: np.ndarray, dim: int) -> np.ndarray:
    vectors = values.astype(np.float64, copy=False).reshape(-1, dim)
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_block_edges(
    blocks: pa.Table, axes: np.ndarray, config: GridConfig
) -> pa.Table:
    """Return spanning forest edges and match counts between two blocks, or within a single block."""
    offsets, nodes = flatten_lists(blocks["nodes"].combine_chunks())
    _, copies = flatten_lists(blocks["copies"].combine_chunks())
    unit_vectors = np.empty((len(nodes), len(axes)))
    for packed, rows in zip(blocks["vectors"], np.split(unit_vectors, offsets[1:-1])):
        buffer = packed.as_buffer()
        rows[:] = _to_unit_vectors(
            np.frombuffer(buffer, f"<f{buffer.size // rows.size}"), len(axes)
        )
    left_block = slice(*offsets[:2])
    right_block = slice(*offsets[-2:])
    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in _iter_candidates(
        unit_vectors @ axes, left_block, right_block, config
    ):
        is_match = (unit_vectors[left] @ unit_vectors[right].T >= config.min_cosine) & (
            left[:, None] < right
        )
        match_counts[left] += is_match @ copies[right]
        match_counts[right] += copies[left] @ is_match
        rows, columns = np.nonzero(is_match & (roots[left, None] != roots[right]))
        roots = union_find(roots, left[rows], right[columns])
    matched = np.flatnonzero(match_counts)
    return pa.table(
        {
            "node": nodes[matched],
            "source": nodes[roots[matched]],
            "links": match_counts[matched],
        }
    )


def _iter_candidates(
    points: np.ndarray, left_block: slice, right_block: slice, config: GridConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each pair of nearby leaves, yield the indices on each side that may match the other side.

    Cosine similarity is at most the dot product along the grid axes plus the product of the
    residual norms. This upper bound is several times cheaper to compute than the exact similarity.
    """
    residual_norms = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
    augmented = np.column_stack([points, residual_norms]).astype(np.float32)
    threshold = config.min_cosine - _SCREEN_MARGIN
    for left, right in _iter_close_leaf_pairs(points, left_block, right_block, config):
        upper_bounds = augmented[left] @ augmented[right].T
        if upper_bounds.max() >= threshold:
            rows = np.flatnonzero(upper_bounds.max(axis=1) >= threshold)
            yield left.start + rows, right.start + np.flatnonzero(
                upper_bounds[rows].max(axis=0) >= threshold
            )


def _iter_close_leaf_pairs(
    points: np.ndarray, left: slice, right: slice, config: GridConfig
) -> Iterator[tuple[slice, slice]]:
    """Bisect two intervals down to leaf size, pruning pairs that are more than epsilon apart."""
    box_cache = {}
    stack = [((left.start, left.stop), (right.start, right.stop))]

    def get_bounding_box(interval: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        if interval not in box_cache:
            interval_points = points[slice(*interval)]
            box_cache[interval] = interval_points.min(axis=0), interval_points.max(
                axis=0
            )
        return box_cache[interval]

    def split_interval(start: int, stop: int) -> list[tuple[int, int]]:
        middle = (start + stop) // 2
        is_leaf = stop - start <= config.leaf_rows
        return [(start, stop)] if is_leaf else [(start, middle), (middle, stop)]

    while stack:
        a, b = stack.pop()
        (a_low, a_high), (b_low, b_high) = get_bounding_box(a), get_bounding_box(b)
        gaps = np.maximum(np.maximum(a_low - b_high, b_low - a_high), 0)
        if gaps @ gaps > config.epsilon**2:
            continue
        child_pairs = [
            (p, q) for p in split_interval(*a) for q in split_interval(*b) if p <= q
        ]
        if len(child_pairs) == 1:
            yield slice(*a), slice(*b)
        else:
            stack += child_pairs
