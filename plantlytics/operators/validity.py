"""Point-in-time lookups of versioned values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlytics.functions.columns import ColumnOrName, as_column
from plantlytics.functions.times import (
    DAY,
    MICROSECOND,
    from_epoch_micros,
    to_epoch_micros,
)
from plantlytics.operators.intervals import aggregate_covering_intervals
from plantlytics.operators.lineage import checkpoint_with_metrics
from plantlytics.operators.running import with_next_row
from plantlytics.operators.sizing import broadcast_within_limit

# Sentinel in epoch microseconds, later than any timestamp with a four-digit year.
_OPEN_END = 2**58
_MAX_BUCKETS = 20_000


def resolve_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's overlapping ``(valid_from, valid_to, value)`` rows into contiguous segments.

    ``valid_to`` is exclusive, and null means open-ended. Where versions overlap, the latest start
    takes precedence, even if its value is null; ties are broken by the greatest value.
    Forward-filling the latest version would be incorrect: when it expires, an older version that
    is still valid applies again.
    """
    intervals = versions.select(
        *keys, *_validity_bounds(), F.struct("valid_from", "value").alias("value")
    ).filter("start < end")
    boundaries = (
        intervals.selectExpr(*keys, "explode(array(start, end)) AS at")
        .filter(F.col("at") < _OPEN_END)
        .distinct()
    )
    effective_versions = aggregate_covering_intervals(
        boundaries, intervals, keys, F.max
    )
    return (
        with_next_row(boundaries, keys, ["at"])
        .join(effective_versions, [*keys, "at"], "left")
        .select(
            *keys,
            from_epoch_micros("at").alias("valid_from"),
            from_epoch_micros("next.at").alias("valid_to"),
            "value.value",
        )
    )


class Timeline:
    """A point-in-time lookup over non-overlapping ``(valid_from, valid_to, value)`` segments.

    A plain range join would compare every row with every segment. Segments are instead exploded
    into daily buckets (wider if they span centuries), so each row is matched to its segment with
    an equi-join. Small segment tables are broadcast to avoid a shuffle.
    """

    def __init__(self, segments: DataFrame):
        segments, metrics = checkpoint_with_metrics(
            segments.select(*_validity_bounds(), "value").toDF(
                "_start", "_end", "_value"
            ),
            first=F.min("_start"),
            last=F.max("_start"),
        )
        self._first = metrics["first"] or 0
        self._last = metrics["last"] or 0
        self._width = max(
            DAY // MICROSECOND, (self._last - self._first) // _MAX_BUCKETS
        )
        buckets = F.sequence(self._bucket("_start"), self._bucket(F.col("_end") - 1))
        self._spread = broadcast_within_limit(
            segments.withColumn("_bucket", F.explode(buckets)),
            metrics["rows"] + _MAX_BUCKETS,
        )

    def attach(
        self, df: DataFrame, time_col: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the value valid at each row's time, or null. Supports streaming DataFrames."""
        micros = to_epoch_micros(time_col)
        in_segment = (F.col("_start") <= micros) & (micros < F.col("_end"))
        joined_df = df.join(
            self._spread,
            (self._bucket(micros) == F.col("_bucket")) & in_segment,
            "left",
        )
        return joined_df.select(*df.columns, F.col("_value").alias(output_col))

    def _bucket(self, micros: ColumnOrName) -> Column:
        offset = F.least(as_column(micros), F.lit(self._last)) - self._first
        return F.call_function("div", offset, F.lit(self._width))


def _validity_bounds() -> list[Column]:
    return [
        to_epoch_micros("valid_from").alias("start"),
        F.coalesce(to_epoch_micros("valid_to"), F.lit(_OPEN_END)).alias("end"),
    ]
