"""Interval overlap operators that avoid materializing every overlapping pair.

Intervals are half-open integer ranges ``[start, end)``, and points have an integer position ``at``.
Any interval decomposes into at most two aligned blocks of each power-of-two size (dyadic
decomposition), and a point falls in one block of each size. Points and intervals can therefore be
equi-joined on the block, after one side is aggregated to a single ``value`` per block. The cost is
O(n log n) regardless of how many intervals cover the same point.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlytics.operators.joins import join_lookup
from plantlytics.operators.lineage import checkpoint_with_metrics
from plantlytics.operators.running import (
    max_before,
    with_running_aggregates,
    sum_before,
)
from plantlytics.operators.sizing import MAX_JOIN_FANOUT, find_skewed_keys

Aggregator = Callable[[str], Column]


def aggregate_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    agg_func: Aggregator = F.min,
) -> DataFrame:
    """For each distinct covered point, aggregate ``value`` over its key's covering intervals.

    Keys with few intervals are joined directly; only skewed keys use block decomposition.
    """
    intervals = intervals.select(*keys, "start", "end", "value").filter("start < end")
    skewed_keys = find_skewed_keys(intervals, keys, MAX_JOIN_FANOUT)
    unskewed = (
        intervals
        if skewed_keys is None
        else join_lookup(intervals, skewed_keys, keys, "left_anti")
    )
    covered = (
        points.join(unskewed, list(keys))
        .filter("start <= at AND at < end")
        .drop("start", "end")
    )
    if skewed_keys is not None:
        skewed_intervals, metrics = checkpoint_with_metrics(
            join_lookup(intervals, skewed_keys, keys, "left_semi"),
            longest=F.max(F.expr("end - start")),
        )
        skewed_points = points.join(skewed_keys, list(keys), "left_semi")
        exponents = _block_size_exponents(metrics["longest"])
        covered = covered.unionByName(
            _lookup_block_aggregates(
                _assign_points_to_blocks(skewed_points, exponents),
                _split_intervals_into_blocks(skewed_intervals, exponents),
                keys,
                agg_func,
            )
        )
    return covered.groupBy(*points.columns).agg(agg_func("value").alias("value"))


def find_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return intervals that overlap within their key, with ``overlap_count`` and ``first_other``.

    Each interval must have a unique ``id`` and a positive length; ``start`` and ``end`` may be of
    any sortable type. Adjacent intervals do not overlap. ``first_other`` is the minimum id of the
    other overlapping intervals.

    When a key's intervals are indexed in start order, each overlaps a contiguous range of later
    indices, plus the earlier intervals whose range contains its own index.
    """
    boundaries = intervals.selectExpr(
        "*",
        "inline(array(struct(start AS bound, 1 AS opens), struct(end AS bound, 0 AS opens)))",
    )
    running_counts = with_running_aggregates(
        boundaries,
        keys,
        ["bound", "opens", "id"],
        opened=sum_before("opens"),
        closed=sum_before(1 - F.col("opens")),
    )
    indexed, metrics = checkpoint_with_metrics(
        running_counts.groupBy(*intervals.columns)
        .agg(
            F.min("opened").alias("_number"),
            F.max("opened").alias("_run_end"),
            (F.max("opened") - F.min("closed") - 1).alias("overlap_count"),
        )
        .filter("overlap_count > 0"),
        longest=F.max(F.expr("_run_end - _number - 1")),
    )

    exponents = _block_size_exponents(metrics["longest"])
    common_cols = [*keys, "id", "id AS value"]
    index_blocks = _assign_points_to_blocks(
        indexed.selectExpr(*common_cols, "_number AS at"), exponents
    )
    range_blocks = _split_intervals_into_blocks(
        indexed.selectExpr(*common_cols, "_number + 1 AS start", "_run_end AS end"),
        exponents,
    )
    earlier = _lookup_block_aggregates(
        index_blocks.drop("value"), range_blocks, keys, F.min
    ).select("id", "value")
    later = _lookup_block_aggregates(
        range_blocks.drop("value"), index_blocks, keys, F.min
    ).select("id", "value")
    min_overlap_ids = (
        earlier.unionByName(later)
        .groupBy("id")
        .agg(F.min("value").alias("first_other"))
    )
    return indexed.drop("_number", "_run_end").join(min_overlap_ids, "id")


def with_incremental_coverage(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``newly_covered``: the length not covered by earlier-starting intervals of the same key.

    Its sum over a key is the length of the union. Each interval needs a unique ``id``.
    """
    with_max_end = with_running_aggregates(
        intervals, keys, ["start", "id"], _covered_to=max_before("end")
    )
    newly_covered = F.expr("greatest(end - greatest(start, _covered_to), 0)")
    return with_max_end.withColumn("newly_covered", newly_covered).drop("_covered_to")


def _block_size_exponents(max_length: int | None) -> Column:
    """Return the exponents of all power-of-two block sizes up to ``max_length``."""
    return F.sequence(F.lit(0), F.lit((max_length or 1).bit_length() - 1))


def _assign_points_to_blocks(points: DataFrame, exponents: Column) -> DataFrame:
    exploded = points.withColumn("_size", F.explode(exponents))
    return exploded.withColumn("_block", F.expr("shiftright(at, _size)"))


def _split_intervals_into_blocks(intervals: DataFrame, exponents: Column) -> DataFrame:
    """Decompose each interval into its maximal aligned power-of-two blocks."""
    first = F.expr("shiftright(start - 1, _size) + 1")
    last = F.expr("shiftright(end, _size) - 1")
    unpaired = F.array(
        F.when(F.pmod(first, 2) == 1, first), F.when(F.pmod(last, 2) == 0, last)
    )
    return (
        intervals.withColumn("_size", F.explode(exponents))
        .filter(first <= last)
        .withColumn("_block", F.explode(unpaired))
        .filter("_block IS NOT NULL")
    )


def _lookup_block_aggregates(
    query_blocks: DataFrame,
    value_blocks: DataFrame,
    keys: Sequence[str],
    agg_func: Aggregator,
) -> DataFrame:
    """Join each row of ``query_blocks`` to the aggregated ``value`` for its block."""
    join_keys = [*keys, "_size", "_block"]
    aggregates = value_blocks.groupBy(*join_keys).agg(agg_func("value").alias("value"))
    return join_lookup(query_blocks, aggregates, join_keys, "inner").drop(
        "_size", "_block"
    )
