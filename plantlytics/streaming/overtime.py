"""Compute actual overtime end times from streams of requests and punches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantlytics.defaults import AS_OF
from plantlytics.functions.columns import ColumnOrName, is_not_true, all_not_null
from plantlytics.functions.times import truncate_to_day, truncate_to_month
from plantlytics.operators.joins import join_lookup, union_all
from plantlytics.operators.lineage import checkpoint
from plantlytics.operators.sizing import broadcast_if_small
from plantlytics.plans.workforce.overtime import (
    OVERTIME_PROCESS,
    PLAN,
    departure_deadline,
    parse_requests,
    filter_real_punches,
    with_actual_times,
)
from plantlytics.sources.folders import Folder
from plantlytics.sources.schemas import SCHEMAS
from plantlytics.sources.stored import KeyedTable, StoredTable
from plantlytics.sources.tables import Location, Source
from plantlytics.streaming.runner import REPLAY_BATCHES, replay, start_stream

_PUNCH_COLUMNS = list(SCHEMAS["attendance_records"])


class OvertimeDepartures:
    """Incrementally maintains the ``actual_overtime`` result.

    A stream-stream join cannot retract a match, but a late request may reveal that a punch was
    system-generated, invalidating the departure matched to other requests. Both streams are
    therefore stored in tables partitioned by month. Each batch recomputes the requests for the
    affected people and time ranges, reading only the relevant partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        as_of: datetime = datetime.max,
        process_id: int = OVERTIME_PROCESS,
    ):
        self._folder = Folder(spark, folder)
        self._as_of = as_of
        self._process_id = process_id
        self._requests = StoredTable(
            self._folder / "requests", by_month_of="within_month_of"
        )
        self._departures = StoredTable(self._folder / "departures", by_month_of="time")
        self.actuals = KeyedTable(self._folder / "actuals", ["request_id"])

    def start(
        self, processes: DataFrame, punches: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts the requests affected by either stream."""
        events = union_all(
            parse_requests(processes, self._process_id).select(*PLAN, "steps"),
            punches.filter((F.col("type") == "LEAVE") & is_not_true("is_break")),
        )
        return start_stream(events, self._folder, self._match, every=every)

    def _match(self, label: str, events: DataFrame) -> None:
        batch_df = checkpoint(events)
        # The few requests that span multiple months go in the null partition, which is always read.
        is_single_month = is_not_true(
            truncate_to_month("planned_from") < truncate_to_month("planned_to")
        )
        month = F.when(is_single_month, F.col("planned_to")).alias("within_month_of")
        self._requests.append(
            label,
            batch_df.filter(all_not_null("planned_to")).select(*PLAN, "steps", month),
        )
        self._departures.append(
            label, batch_df.filter(all_not_null("time")).select(*_PUNCH_COLUMNS)
        )

        # A new request can affect others because it may have generated a punch at its planned end.
        event_time = F.coalesce("time", "planned_to")
        overlapping_requests = _PersonTimeRanges(
            batch_df, event_time, event_time
        ).meeting(self._requests, "planned_from", "planned_to")
        affected_requests = checkpoint(
            union_all(batch_df.filter(all_not_null("request_id")), overlapping_requests)
            .select(*PLAN)
            .distinct()
        )
        search_ranges = _PersonTimeRanges(
            affected_requests, "planned_from", departure_deadline()
        )
        real_punches = filter_real_punches(
            search_ranges.meeting(self._requests, "planned_to", "planned_to"),
            checkpoint(search_ranges.meeting(self._departures, "time", "time")),
        )
        self.actuals.upsert(
            label, with_actual_times(affected_requests, real_punches, self._as_of)
        )


def stream_overtime_departures(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    batches: int = REPLAY_BATCHES,
    as_of: datetime = AS_OF,
    process_id: int = OVERTIME_PROCESS,
) -> DataFrame:
    """Replay overtime requests and punches as streams and return each request's actual end time."""
    root = Folder.given_or_new(spark, folder, "overtime-departures")
    job = OvertimeDepartures(spark, root, as_of, process_id)
    job.start(
        replay(source, "process_executions", root, batches),
        replay(source, "attendance_records", root, batches),
    ).awaitTermination()
    return job.actuals.read()


class _PersonTimeRanges:
    """Per-person time ranges from the earliest start, truncated to the day, to the latest end."""

    def __init__(self, rows: DataFrame, start: ColumnOrName, end: ColumnOrName):
        self._periods = (rows, start, end)
        bounds = truncate_to_day(F.min(start)).alias("earliest"), F.max(end).alias(
            "latest"
        )
        self._spans = broadcast_if_small(rows.groupBy("person_id").agg(*bounds))

    def meeting(self, table: StoredTable, start: str, end: str) -> DataFrame:
        """Read the rows that overlap their person's time range from the relevant month partitions."""
        df = table.read_months(*self._periods)
        overlaps = (F.col(start) <= F.col("latest")) & (F.col(end) >= F.col("earliest"))
        return (
            join_lookup(df, self._spans, ["person_id"], "inner")
            .filter(overlaps)
            .select(*df.columns)
        )
