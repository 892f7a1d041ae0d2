"""Compute rolling totals of booked versus standard minutes from a stream of work records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantlytics.functions.columns import all_not_null
from plantlytics.functions.numbers import sum_or_zero
from plantlytics.functions.times import DAY, truncate_to_day
from plantlytics.operators.lineage import checkpoint
from plantlytics.sources.folders import Folder
from plantlytics.sources.stored import KeyedTable
from plantlytics.sources.tables import Location, Source
from plantlytics.streaming.runner import REPLAY_BATCHES, replay, start_stream

WINDOW_DAYS = 30

_WINDOW_KEYS = ("stage_id", "window_start", "window_end")
_MINUTE_COLUMNS = ("booked_minutes", "standard_minutes", "variance_minutes")


class LaborWindows:
    """Maintains per-stage totals over sliding windows of ``days`` days, starting each midnight.

    Spark's sliding ``window`` would duplicate every record for each day of the window. Instead,
    each batch is pre-aggregated by day, and only the daily totals are exploded and merged into
    the stored windows.
    """

    def __init__(self, spark: SparkSession, folder: Location, days: int = WINDOW_DAYS):
        self._folder = Folder(spark, folder)
        self._length = days * DAY
        self.windows = KeyedTable(self._folder / "windows", _WINDOW_KEYS)

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that upserts the windows affected by new work records."""
        labor_minutes = (
            records.filter("kind = 'WORK' AND NOT deleted")
            .filter(all_not_null("started_at", "worker_minutes", "standard_minutes"))
            .select(
                "stage_id",
                truncate_to_day("started_at").alias("day"),
                F.lit(1).alias("record_count"),
                F.col("worker_minutes").alias("booked_minutes"),
                "standard_minutes",
                F.expr("worker_minutes - standard_minutes AS variance_minutes"),
            )
        )
        return start_stream(labor_minutes, self._folder, self._add, every=every)

    def _add(self, label: str, batch_df: DataFrame) -> None:
        window_starts = F.sequence(
            F.col("day") - (self._length - DAY), "day", F.lit(DAY)
        )
        window_increments = (
            checkpoint(_aggregate_totals(batch_df, "stage_id", "day"))
            .withColumn("window_start", F.explode(window_starts))
            .withColumn("window_end", F.col("window_start") + self._length)
        )
        self.windows.merge(
            label, window_increments, lambda df: _aggregate_totals(df, *_WINDOW_KEYS)
        )


def stream_labor_windows(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    batches: int = REPLAY_BATCHES,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Replay work records as a stream and return rolling booked and standard minutes per stage."""
    root = Folder.given_or_new(spark, folder, "labor-windows")
    job = LaborWindows(spark, root, days)
    job.start(replay(source, "work_records", root, batches)).awaitTermination()
    return job.windows.read()


def _aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("record_count").alias("record_count"),
        *(sum_or_zero(name).alias(name) for name in _MINUTE_COLUMNS),
    )
