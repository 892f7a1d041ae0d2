"""Streaming views over time-clock punches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantlytics.defaults import AS_OF
from plantlytics.functions.times import SECOND, elapsed_units, timestamp_literal
from plantlytics.operators.lineage import checkpoint
from plantlytics.plans.workforce.attendance import (
    PERSON_DAY_KEYS,
    day_totals,
    build_punch_entries,
)
from plantlytics.plans.workforce.breaks import filter_break_punches, pair_breaks
from plantlytics.plans.workforce.shifts import get_presence_changes
from plantlytics.sources.folders import Folder
from plantlytics.sources.stored import KeyedTable, StoredTable
from plantlytics.sources.tables import Location, Source, read_table
from plantlytics.streaming.runner import REPLAY_BATCHES, replay, start_stream


class PunchBounds:
    """Maintains the first arrival and last departure per person and day.

    The number of days grows without bound, so they are not held in streaming state. Each batch's
    aggregates are merged with the stored daily rows of the affected months.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self._folder = Folder(spark, folder)
        self.days = KeyedTable(
            self._folder / "days", PERSON_DAY_KEYS, by_month_of="work_date"
        )

    def start(self, punches: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts the daily rows affected by incoming punches."""
        return start_stream(
            build_punch_entries(punches), self._folder, self._merge, every=every
        )

    def _merge(self, batch_label: str, entries: DataFrame) -> None:
        self.days.merge(batch_label, checkpoint(day_totals(entries)), day_totals)


class PresenceBoard:
    """Tracks each person's status (clocked in, on break or clocked out) from their latest punch."""

    def __init__(self, spark: SparkSession, folder: Location, people: DataFrame):
        self._folder = Folder(spark, folder)
        self._people = people.selectExpr("id AS person_id", "cost_center_id")
        self.board = KeyedTable(self._folder / "board", ["person_id"])

    def start(self, punches: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts people with new punches. State holds one punch per person."""
        latest_punches = (
            get_presence_changes(punches)
            .groupBy("person_id")
            .agg(F.max(F.struct("time", "id", "presence")).alias("punch"))
        )
        return start_stream(
            latest_punches, self._folder, self._show, aggregated=True, every=every
        )

    def _show(self, batch_label: str, latest_punches: DataFrame) -> None:
        updates = latest_punches.join(self._people, "person_id").selectExpr(
            "person_id",
            "cost_center_id",
            "punch.id AS punch_id",
            "punch.time AS punch_time",
            "punch.presence",
        )
        self.board.upsert(batch_label, updates)


class BreakPairs:
    """Pairs each break with its return. A late-arriving punch can complete or split a stored break.

    Punches are stored in a table partitioned by month rather than in streaming state, where all of
    a shared badge's punches for a day would form a single state value.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self._folder = Folder(spark, folder)
        self._punches = StoredTable(self._folder / "punches", by_month_of="work_date")
        self.breaks = KeyedTable(self._folder / "breaks", ["punch_id"])

    def start(self, punches: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that recomputes break pairs for the days affected by incoming punches."""
        return start_stream(
            filter_break_punches(punches), self._folder, self._pair, every=every
        )

    def _pair(self, batch_label: str, break_punches: DataFrame) -> None:
        self._punches.append(batch_label, break_punches)
        affected = self._punches.read(
            self._punches.changed_by(batch_label).select(*PERSON_DAY_KEYS)
        )
        departures = pair_breaks(affected).filter("type = 'LEAVE'")
        updates = departures.select(
            F.col("id").alias("punch_id"),
            "person_id",
            F.col("time").alias("left_at"),
            "returned_at",
            elapsed_units("time", "returned_at", SECOND).alias("break_seconds"),
            "missing_return",
        )
        self.breaks.upsert(batch_label, updates)


def stream_punch_bounds(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the punches and return the first arrival and last departure per person and day."""
    root = Folder.given_or_new(spark, folder, "punch-bounds")
    job = PunchBounds(spark, root)
    job.start(replay(source, "attendance_records", root, batches)).awaitTermination()
    return job.days.read()


def stream_current_presence(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    batches: int = REPLAY_BATCHES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Stream the punches up to ``as_of`` and return each person's presence status."""
    root = Folder.given_or_new(spark, folder, "presence")
    job = PresenceBoard(spark, root, read_table(spark, source, "people"))
    punches = replay(source, "attendance_records", root, batches)
    job.start(
        punches.filter(F.col("time") <= timestamp_literal(as_of))
    ).awaitTermination()
    return job.board.read()


def stream_break_pairs(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the punches and return the breaks, flagging those with no return punch."""
    root = Folder.given_or_new(spark, folder, "break-pairs")
    job = BreakPairs(spark, root)
    job.start(replay(source, "attendance_records", root, batches)).awaitTermination()
    return job.breaks.read()
