"""Running aggregates and adjacent-row lookups that tolerate skewed keys.

A window function sorts a whole group in one task, which stalls on a hot key such as a shared badge
or a product used in every machine. Skewed groups are therefore split into slices by range
partitioning, which adapts to the row distribution even if all rows have the same timestamp. Each
slice is scanned independently, then combined with a one-row aggregate of the preceding or
following slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.functions.columns import ColumnOrName
from plantlytics.functions.numbers import or_zero
from plantlytics.operators.joins import join_lookup
from plantlytics.operators.lineage import checkpoint
from plantlytics.operators.sizing import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    find_skewed_keys,
)


@dataclass(frozen=True)
class Scan:
    """A running aggregate over the preceding or following rows, excluding the current row."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False
    subgroup: tuple[str, ...] = ()

    def within(self, *subgroup: str) -> "Scan":
        """Return a copy that also partitions by these columns, without an extra shuffle."""
        return replace(self, subgroup=subgroup)

    def over(
        self, value: ColumnOrName, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the aggregate as a window expression.

        Look-ahead scans reverse the sort order: Spark recomputes an unbounded-following frame for
        every row, but evaluates an unbounded-preceding frame incrementally.
        """
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys, *self.subgroup).orderBy(
            *map(direction, order_by)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _add(first: Column, second: Column) -> Column:
    return or_zero(first) + or_zero(second)


def sum_before(value: ColumnOrName) -> Scan:
    """Return a scan that sums the preceding rows, giving 0 for the first row."""
    return Scan(value, F.sum, _add)


def sum_after(value: ColumnOrName) -> Scan:
    """Return a scan that sums the following rows, giving 0 for the last row."""
    return Scan(value, F.sum, _add, looks_ahead=True)


def max_before(value: ColumnOrName) -> Scan:
    """Return a scan for the maximum over the preceding rows.

    For a struct that starts with the sort columns, this is the previous row's value.
    """
    return Scan(value, F.max, F.greatest)


def min_after(value: ColumnOrName) -> Scan:
    """Return a scan for the minimum over the following rows.

    For a struct that starts with the sort columns, this is the next row's value.
    """
    return Scan(value, F.min, F.least, looks_ahead=True)


def max_after(value: ColumnOrName) -> Scan:
    """Return a scan for the maximum over the following rows."""
    return Scan(value, F.max, F.greatest, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add a column for each scan, partitioned by ``keys`` and sorted by ``order_by``.

    Null keys are grouped together, and nulls sort first. Large inputs are read more than once, so
    checkpoint any input that is expensive to compute.
    """
    skewed_keys = find_skewed_keys(rows, keys, MAX_GROUP_ROWS)
    if skewed_keys is None:
        for name, scan in scans.items():
            window_agg = scan.over(scan.value, keys, order_by)
            rows = rows.withColumn(name, scan.combine(window_agg, F.lit(None)))
        return rows

    # Range boundaries are sampled, so checkpoint to keep the slices consistent across reads.
    sliced_df = checkpoint(
        join_lookup(rows, skewed_keys, keys, "left_semi")
        .repartitionByRange(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    non_skewed_df = join_lookup(rows, skewed_keys, keys, "left_anti").withColumn(
        "_slice", F.lit(0)
    )
    scanned_df = sliced_df.unionByName(non_skewed_df)
    for name, scan in scans.items():
        scanned_df = scanned_df.withColumn(
            name, scan.over(scan.value, [*keys, "_slice"], order_by)
        )
    for subgroup in dict.fromkeys(scan.subgroup for scan in scans.values()):
        subgroup_scans = {
            name: scan for name, scan in scans.items() if scan.subgroup == subgroup
        }
        carry_df = broadcast_if_small(
            _compute_slice_carry(sliced_df, keys, subgroup, subgroup_scans)
        )
        scanned_df = join_lookup(scanned_df, carry_df, [*keys, *subgroup, "_slice"])
    return scanned_df.select(
        *rows.columns,
        *(
            scan.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, scan in scans.items()
        ),
    )


def with_next_row(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Add a ``next`` struct of the next row's sort columns and ``extra_cols``, or null if none."""
    return with_running_aggregates(
        rows, keys, order_by, next=min_after(F.struct(*order_by, *extra_cols))
    )


def _compute_slice_carry(
    sliced_df: DataFrame,
    keys: Sequence[str],
    subgroup: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    """Compute each scan's carry-in value per slice from the preceding or following slices."""
    slice_keys = [*keys, *subgroup, "_slice"]
    slice_aggregates = sliced_df.groupBy(*slice_keys).agg(
        *(scan.aggregate(scan.value).alias(name) for name, scan in scans.items())
    )
    # Cast back because a sum of sums widens the decimal so much that further addition loses scale.
    dtypes = dict(slice_aggregates.dtypes)
    return slice_aggregates.select(
        *slice_keys,
        *(
            scan.over(name, keys, ["_slice"])
            .cast(dtypes[name])
            .alias(f"_carried_{name}")
            for name, scan in scans.items()
        ),
    )
