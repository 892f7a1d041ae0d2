"""Overtime requests and the actual overtime worked.

A request is an execution of an approval process with manually entered attributes. On approval, the
process generates punches at the planned times, which must be distinguished from real punches.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import AS_OF
from plantlytics.functions.attributes import attributes, parse_timestamp
from plantlytics.functions.columns import is_not_true, all_not_null
from plantlytics.functions.numbers import or_zero
from plantlytics.functions.text import get_translation, trim_to_null
from plantlytics.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    units_to_micros,
    elapsed_units,
    micros_to_units,
    truncate_to_day,
    timestamp_literal,
    to_epoch_micros,
)
from plantlytics.operators.intervals import aggregate_covering_intervals, find_overlaps
from plantlytics.operators.joins import join_lookup, build_unique_key_lookup
from plantlytics.operators.lineage import checkpoint, checkpoint_with_metrics
from plantlytics.operators.sizing import broadcast_within_limit
from plantlytics.operators.temporal import as_of_join
from plantlytics.plans.quality.findings import to_findings
from plantlytics.plans.workforce.attendance import PERSON_DAY_KEYS
from plantlytics.sources.tables import Source, read_code_list, read_table

# Process definition ID for overtime approvals, and the step types that generate punches.
OVERTIME_PROCESS = 190
FILL_STEPS = ("FILL_TASK", "AUTOMATIC_FILL_TASK")
# How far a punch's creation time may fall outside the interval of the step that generated it.
STEP_TOLERANCE = SECOND

# Request form attributes, and the languages for reason labels.
_TIME_FIELDS = ("overtime_from", "overtime_to")
_TEXT_FIELDS = (
    "overtime_ordered_by",
    "overtime_reason",
    "batch_number",
    "machine_serial_number",
)
_REASON_LANGUAGES = ("2", "cs")

_MAX_EXPLODED_DAYS = 31

PLAN = ["request_id", "person_id", "planned_from", "planned_to"]


def parse_requests(processes: DataFrame, process_id: int) -> DataFrame:
    """Parse overtime process executions into typed rows. Unparseable timestamps become null."""
    return (
        processes.filter(F.col("process_definition_id") == process_id)
        .withColumn("form", attributes("free_attributes", *_TIME_FIELDS, *_TEXT_FIELDS))
        .select(
            F.col("id").alias("request_id"),
            F.col("entity_id").alias("person_id"),
            parse_timestamp("form.overtime_from").alias("planned_from"),
            parse_timestamp("form.overtime_to").alias("planned_to"),
            F.col("form.overtime_ordered_by").alias("ordered_by"),
            F.col("form.overtime_reason").alias("reason_code"),
            "form.batch_number",
            "form.machine_serial_number",
            "created_at",
            "steps",
        )
    )


def read_requests(spark: SparkSession, source: Source, process_id: int) -> DataFrame:
    """Read and parse the overtime requests from a source."""
    return parse_requests(read_table(spark, source, "process_executions"), process_id)


def find_unparseable_planned_times(processes: DataFrame, process_id: int) -> DataFrame:
    """Return findings for non-blank planned times that cannot be parsed as timestamps."""
    invalid_values = (
        processes.filter(F.col("process_definition_id") == process_id)
        .select("id", F.inline(F.array(attributes("free_attributes", *_TIME_FIELDS))))
        .unpivot("id", list(_TIME_FIELDS), "key", "value")
        .filter(trim_to_null("value").isNotNull() & parse_timestamp("value").isNull())
    )
    return to_findings(invalid_values, "process_executions", "TIMESTAMP")


def with_batch(requests: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``batch_id`` where the entered batch number matches exactly one production batch."""
    production_batches = batches.filter("production_batch").selectExpr(
        "number", "id AS batch_id"
    )
    batch_lookup = build_unique_key_lookup(production_batches, "number", "batch_id")
    keyed_requests = requests.withColumn("number", F.trim("batch_number"))
    return join_lookup(keyed_requests, batch_lookup, ["number"]).drop("number")


def with_reason(requests: DataFrame, reasons: DataFrame) -> DataFrame:
    """Add the reason code's label as ``reason``, falling back to the code itself."""
    label = get_translation("name", _REASON_LANGUAGES, skip_empty=True)
    labels = reasons.groupBy(F.col("code").alias("reason_code")).agg(
        F.min_by(label, "id").alias("reason")
    )
    labelled_requests = requests.join(labels, "reason_code", "left")
    return labelled_requests.withColumn("reason", F.coalesce("reason", "reason_code"))


def find_generated_punches(requests: DataFrame, punches: DataFrame) -> DataFrame:
    """Return the punches generated by a request, each with the lowest matching ``request_id``.

    A generated punch exactly matches the planned start or end, has no IP address, was never edited,
    and was created during one of the request's fill steps.
    """
    join_keys = ["person_id", "type", "time"]
    step_start = F.coalesce("step.started_at", "step.created_at") - STEP_TOLERANCE
    step_end = F.coalesce("step.finished_at", "step.updated_at") + STEP_TOLERANCE
    expected_punches = (
        requests.select(*PLAN, F.explode("steps").alias("step"))
        .filter(F.col("step.type").isin(*FILL_STEPS))
        .select(
            "person_id",
            F.expr(
                "stack(2, 'ARRIVE', planned_from, 'LEAVE', planned_to) AS (type, time)"
            ),
            to_epoch_micros(step_start).alias("start"),
            (to_epoch_micros(step_end) + 1).alias("end"),
            F.col("request_id").alias("value"),
        )
        .filter(all_not_null(*join_keys))
    )
    candidate_punches = (
        punches.filter("ip_address IS NULL AND updated_at <= created_at")
        .filter(is_not_true("is_break"))
        .select(
            F.col("id").alias("punch_id"),
            *join_keys,
            to_epoch_micros("created_at").alias("at"),
        )
    )
    matched = aggregate_covering_intervals(
        candidate_punches, expected_punches, join_keys
    )
    return matched.selectExpr("punch_id", *join_keys, "value AS request_id")


def filter_real_punches(requests: DataFrame, punches: DataFrame) -> DataFrame:
    """Return arrivals and departures, excluding breaks and punches generated by a request."""
    attendance_punches = punches.filter("type IN ('ARRIVE', 'LEAVE')").filter(
        is_not_true("is_break") & all_not_null("person_id", "time")
    )
    generated_ids = find_generated_punches(requests, attendance_punches).selectExpr(
        "punch_id AS id"
    )
    return attendance_punches.select("id", "person_id", "type", "time").join(
        generated_ids, "id", "left_anti"
    )


def find_candidate_departures(requests: DataFrame, punches: DataFrame) -> DataFrame:
    """Return the departures on days covered by a request for the same person.

    A request longer than a month is a data entry error and matches all of that person's departures.
    """
    start_date = F.to_date("planned_from")
    end_date = F.to_date("planned_to")
    days = F.when(
        F.datediff(end_date, start_date) <= _MAX_EXPLODED_DAYS,
        F.sequence(start_date, end_date),
    )
    requested_days, metrics = checkpoint_with_metrics(
        requests.filter("planned_from < planned_to")
        .select("person_id", F.explode_outer(days).alias("day"))
        .groupBy("person_id")
        .agg(F.expr("if(count(day) = count(*), collect_set(day), NULL) AS days")),
        days=F.sum(F.array_size("days")),
    )
    requested_days = broadcast_within_limit(
        requested_days, metrics["rows"] + (metrics["days"] or 0)
    )
    departures = punches.filter("type = 'LEAVE'").join(requested_days, "person_id")
    return departures.filter("days IS NULL OR array_contains(days, date(time))").drop(
        "days"
    )


def departure_deadline() -> Column:
    """Return the inclusive cutoff for a request's departure: the end of its last planned day."""
    return truncate_to_day("planned_to") + (DAY - MICROSECOND)


def with_actual_times(
    requests: DataFrame, real_punches: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``actual_from`` and ``actual_to``, which are both null if no departure matches.

    Overtime ends at the person's last real departure between its planned start and the end of its
    last planned day. It starts at the planned time; no arrival punch is required.
    """
    last_daily_departures = (
        real_punches.filter(
            (F.col("type") == "LEAVE") & (F.col("time") <= timestamp_literal(as_of))
        )
        .groupBy("person_id", F.to_date("time"))
        .agg(F.max("time").alias("time"))
        .select("person_id", "time")
    )
    matched = as_of_join(
        requests, checkpoint(last_daily_departures), ["person_id"], departure_deadline()
    )
    has_overtime = F.expr("planned_from < planned_to AND planned_from < event.time")
    return matched.select(
        *requests.columns,
        F.when(has_overtime, F.col("planned_from")).alias("actual_from"),
        F.when(has_overtime, F.col("event.time")).alias("actual_to"),
    )


def with_net_hours(actuals: DataFrame, breaks: DataFrame) -> DataFrame:
    """Add ``break_hours``, ``net_hours`` and ``status`` using the output of ``daily_breaks``.

    All breaks on the day the overtime starts are deducted, even those outside the overtime period.
    If a break has no return punch, both hour columns are null.
    """
    overtime_minutes = elapsed_units("actual_from", "actual_to", MINUTE)
    break_minutes = or_zero("break_minutes")
    net_minutes = F.greatest(overtime_minutes - break_minutes, F.lit(0))
    breaks_complete = is_not_true("missing_return")
    status = (
        F.when(~breaks_complete, "MISSING_BREAK_RETURN")
        .when(overtime_minutes.isNull(), "MISSING_DEPARTURE")
        .when(break_minutes > overtime_minutes, "BREAKS_EXCEED_OVERTIME")
        .otherwise("OK")
    )
    keyed_actuals = actuals.withColumn("work_date", F.to_date("planned_from"))
    return join_lookup(keyed_actuals, breaks, PERSON_DAY_KEYS).select(
        *actuals.columns,
        F.when(
            breaks_complete & all_not_null("planned_from"),
            _minutes_to_hours(break_minutes),
        ).alias("break_hours"),
        F.when(
            breaks_complete & all_not_null("actual_to"), _minutes_to_hours(net_minutes)
        ).alias("net_hours"),
        status.alias("status"),
    )


def overtime_requests(
    spark: SparkSession, source: Source, *, process_id: int = OVERTIME_PROCESS
) -> DataFrame:
    """Return the parsed overtime requests, enriched with their batch ID and reason label."""
    requests = read_requests(spark, source, process_id)
    requests = with_batch(requests, read_table(spark, source, "batches"))
    requests = with_reason(requests, read_code_list(spark, source, "OVERTIME_REASON"))
    return requests.select(*PLAN, "ordered_by", "batch_number", "batch_id", "reason")


def generated_punches(
    spark: SparkSession, source: Source, *, process_id: int = OVERTIME_PROCESS
) -> DataFrame:
    """Return the punches generated by the approval process, which do not prove attendance."""
    punches = read_table(spark, source, "attendance_records")
    return find_generated_punches(read_requests(spark, source, process_id), punches)


def actual_overtime(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    process_id: int = OVERTIME_PROCESS,
) -> DataFrame:
    """Derive each overtime request's actual end time from the person's last real departure."""
    requests = checkpoint(
        read_requests(spark, source, process_id).select(*PLAN, "steps")
    )
    departures = find_candidate_departures(
        requests, read_table(spark, source, "attendance_records")
    )
    return with_actual_times(
        requests.select(*PLAN), filter_real_punches(requests, departures), as_of
    )


def overlapping_overtime(
    spark: SparkSession, source: Source, *, process_id: int = OVERTIME_PROCESS
) -> DataFrame:
    """Find overlapping requests for the same person, which might be paid twice."""
    periods = (
        checkpoint(read_requests(spark, source, process_id).select(*PLAN))
        .toDF("id", "person_id", "start", "end")
        .filter("person_id IS NOT NULL AND start < end")
    )
    return (
        find_overlaps(periods, ["person_id"])
        .select(*periods.columns, "overlap_count", "first_other")
        .toDF(*PLAN, "overlap_count", "first_other_id")
    )


def _minutes_to_hours(minutes: Column) -> Column:
    return micros_to_units(units_to_micros(minutes, MINUTE), HOUR, 2)
