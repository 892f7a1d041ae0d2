"""Shifts and on-site presence derived from each person's time clock punches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.columns import is_not_true, all_not_null
from plantlytics.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    elapsed_units,
    truncate_to_hour,
    interval_to_units,
)
from plantlytics.operators.joins import union_all
from plantlytics.operators.lineage import checkpoint
from plantlytics.operators.running import (
    max_before,
    with_running_aggregates,
    with_next_row,
)
from plantlytics.operators.temporal import as_of_join
from plantlytics.plans.workforce.overtime import (
    OVERTIME_PROCESS,
    PLAN,
    read_requests,
    filter_real_punches,
)
from plantlytics.sources.tables import Source, read_table, read_work

MAX_SHIFT = timedelta(hours=24)


def get_presence_changes(punches: DataFrame) -> DataFrame:
    """Return each arrival and departure with the person's resulting ``presence`` state."""
    presence = (
        F.when(F.col("type") == "ARRIVE", "CLOCKED_IN")
        .when(F.col("is_break"), "ON_BREAK")
        .otherwise("CLOCKED_OUT")
    )
    return (
        punches.filter("type IN ('ARRIVE', 'LEAVE')")
        .filter(all_not_null("person_id", "time"))
        .select("person_id", "time", "id", presence.alias("presence"))
    )


def shift_sessions(
    spark: SparkSession,
    source: Source,
    *,
    max_shift: timedelta = MAX_SHIFT,
    process_id: int = OVERTIME_PROCESS,
) -> DataFrame:
    """Sessionize punches by pairing each real arrival with the next departure, even overnight.

    ``left_at`` is null unless the next punch is a departure less than ``max_shift`` later.
    """
    punches = read_table(spark, source, "attendance_records")
    real_punches = checkpoint(
        filter_real_punches(read_requests(spark, source, process_id), punches)
    )
    has_departure = (F.col("next.type") == "LEAVE") & (
        F.expr("next.time - time") < F.lit(max_shift)
    )
    return (
        with_next_row(real_punches, ["person_id"], ["time", "id"], "type")
        .filter("type = 'ARRIVE'")
        .select(
            F.col("id").alias("punch_id"),
            "person_id",
            F.col("time").alias("arrived_at"),
            F.when(has_departure, F.col("next.time")).alias("left_at"),
        )
        .withColumn("shift_seconds", elapsed_units("arrived_at", "left_at", SECOND))
    )


def hourly_presence(
    spark: SparkSession,
    source: Source,
    *,
    max_shift: timedelta = MAX_SHIFT,
    process_id: int = OVERTIME_PROCESS,
) -> DataFrame:
    """Aggregate headcount and time on site per cost center and clock hour."""
    shifts = shift_sessions(spark, source, max_shift=max_shift, process_id=process_id)
    person_cost_centers = read_table(spark, source, "people").selectExpr(
        "id AS person_id", "cost_center_id"
    )
    hour_starts = F.sequence(
        truncate_to_hour("arrived_at"), F.col("left_at") - MICROSECOND, F.lit(HOUR)
    )
    hour_end = F.col("hour_start") + HOUR
    hour_overlap = F.least("left_at", hour_end) - F.greatest("arrived_at", "hour_start")
    return (
        shifts.filter("left_at > arrived_at")
        .join(person_cost_centers, "person_id", "left")
        .withColumn("hour_start", F.explode(hour_starts))
        .groupBy("cost_center_id", "hour_start")
        .agg(
            F.count_distinct("person_id").alias("headcount"),
            interval_to_units(F.sum(hour_overlap), SECOND).alias("present_seconds"),
        )
    )


def short_rest_periods(
    spark: SparkSession,
    source: Source,
    *,
    min_rest: timedelta = timedelta(hours=11),
    max_shift: timedelta = MAX_SHIFT,
    process_id: int = OVERTIME_PROCESS,
) -> DataFrame:
    """Find shifts that started less than ``min_rest`` after the person's previous shift ended."""
    shifts = checkpoint(
        shift_sessions(spark, source, max_shift=max_shift, process_id=process_id)
    )
    return (
        with_running_aggregates(
            shifts,
            ["person_id"],
            ["arrived_at", "punch_id"],
            rest_from=max_before("left_at"),
        )
        .filter(F.expr("arrived_at - rest_from") < F.lit(min_rest))
        .select("punch_id", "person_id", "rest_from", "arrived_at")
        .withColumn("rest_minutes", elapsed_units("rest_from", "arrived_at", MINUTE))
    )


def unrequested_overtime(
    spark: SparkSession,
    source: Source,
    *,
    usual_shift: timedelta = timedelta(hours=9),
    max_shift: timedelta = MAX_SHIFT,
    process_id: int = OVERTIME_PROCESS,
) -> DataFrame:
    """Find shifts longer than ``usual_shift`` with no overlapping overtime request for that person.

    The overtime reports are based on requests, so they never include these hours.
    """
    long_shifts = checkpoint(
        shift_sessions(spark, source, max_shift=max_shift, process_id=process_id)
        .filter(F.expr("left_at - arrived_at") > F.lit(usual_shift))
        .selectExpr("*", "left_at AS moment")
    )
    requests = (
        checkpoint(read_requests(spark, source, process_id).select(*PLAN))
        .filter("planned_from < planned_to")
        .withColumnRenamed("planned_from", "moment")
    )
    # For each shift, find the latest planned end among requests starting before the shift ends.
    timeline = with_running_aggregates(
        union_all(long_shifts, requests),
        ["person_id"],
        ["moment", "request_id"],
        requested_to=max_before("planned_to"),
    )
    extra_minutes = elapsed_units(F.col("arrived_at") + usual_shift, "left_at", MINUTE)
    return (
        timeline.filter(
            all_not_null("punch_id") & is_not_true(F.expr("requested_to > arrived_at"))
        )
        .select("punch_id", "person_id", "arrived_at", "left_at")
        .withColumn("extra_minutes", extra_minutes)
    )


def work_presence_check(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each work record to the person's latest punch to detect work logged while away."""
    work_records = (
        read_work(spark, source)
        .filter(all_not_null("person_id", "started_at"))
        .selectExpr("id AS record_id", "person_id", "started_at")
    )
    presence_changes = get_presence_changes(
        read_table(spark, source, "attendance_records")
    )
    return as_of_join(
        work_records, presence_changes, ["person_id"], "started_at"
    ).selectExpr(
        *work_records.columns,
        "event.id AS punch_id",
        "event.time AS punch_time",
        "coalesce(event.presence, 'NO_PUNCH') AS presence",
    )
