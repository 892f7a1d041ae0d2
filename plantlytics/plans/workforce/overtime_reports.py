"""Overtime reports by employee and sales order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlytics.defaults import AS_OF, BASE_URL
from plantlytics.functions.columns import ColumnOrName, all_not_null
from plantlytics.functions.numbers import or_zero, divide_and_round, sum_or_zero
from plantlytics.functions.text import build_entity_url, trim_to_null
from plantlytics.functions.times import format_datetime, truncate_to_month
from plantlytics.operators.joins import fan_out_join, join_lookup, union_all
from plantlytics.operators.lineage import checkpoint, run_concurrently
from plantlytics.plans.production.supply import SupplyTrace
from plantlytics.plans.quality.findings import FindingsHandler, log_findings
from plantlytics.plans.workforce.breaks import aggregate_breaks
from plantlytics.plans.workforce.overtime import (
    OVERTIME_PROCESS,
    PLAN,
    find_candidate_departures,
    read_requests,
    filter_real_punches,
    find_unparseable_planned_times,
    with_actual_times,
    with_batch,
    with_net_hours,
    with_reason,
)
from plantlytics.plans.workforce.payroll import monthly_pay_on
from plantlytics.sources.shared import compute_once
from plantlytics.sources.tables import (
    Source,
    read_code_list,
    read_person_names,
    read_table,
)

_TIME_COLUMNS = ("planned_from", "planned_to", "actual_from", "actual_to")


def overtime_register(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    process_id: int = OVERTIME_PROCESS,
    base_url: str = BASE_URL,
    on_unreadable: FindingsHandler = log_findings,
) -> DataFrame:
    """List all overtime requests, newest first, with planned and actual times as strings.

    Each request is traced through its batch to the related sales orders and machines.
    """
    requests = _read_validated_requests(spark, source, process_id, on_unreadable)
    traced_requests = compute_once(
        _trace_requests, spark, source, requests, as_of, base_url
    )
    return _format_report(
        traced_requests,
        base_url,
        *(format_datetime(name).alias(name) for name in _TIME_COLUMNS),
    )


def overtime_net_hours(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    process_id: int = OVERTIME_PROCESS,
    base_url: str = BASE_URL,
    on_unreadable: FindingsHandler = log_findings,
) -> DataFrame:
    """List all overtime requests with their hours net of breaks, for payroll.

    Returns the same rows as ``overtime_register``, with timestamps instead of strings. ``status``
    flags issues that must be resolved before the hours can be paid.
    """
    requests = _read_validated_requests(spark, source, process_id, on_unreadable)
    traced_requests = compute_once(
        _trace_requests, spark, source, requests, as_of, base_url
    )
    net_hours = with_net_hours(
        traced_requests, _read_break_totals(spark, source, requests, as_of)
    )
    return _format_report(
        net_hours, base_url, *_TIME_COLUMNS, "break_hours", "net_hours", "status"
    )


def overtime_by_order(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    process_id: int = OVERTIME_PROCESS,
) -> DataFrame:
    """Allocate net overtime evenly across the sales orders linked to each request's batch.

    Unmatched hours are reported under a null ``sales_order_id`` to preserve the total.
    """
    requests = _requests_with_batches(spark, source, process_id)
    actuals, orders = run_concurrently(
        spark,
        lambda: _with_actual_times(spark, source, requests, as_of),
        lambda: _build_supply_trace(spark, source, requests).orders,
    )
    hours = checkpoint(
        with_net_hours(actuals, _read_break_totals(spark, source, requests, as_of))
        .filter(all_not_null("net_hours"))
        .groupBy("batch_id", "person_id")
        .agg(
            F.count("*").alias("requests"),
            F.sum("net_hours").cast("double").alias("hours"),
        )
    )
    order_counts = orders.groupBy("batch_id").agg(F.count("*").alias("order_count"))
    hours = join_lookup(hours, order_counts, ["batch_id"])
    return (
        union_all(
            fan_out_join(hours, orders, ["batch_id"]),
            hours.filter("order_count IS NULL"),
        )
        .groupBy("sales_order_id")
        .agg(
            F.sum("requests").alias("request_count"),
            F.count_distinct("person_id").alias("person_count"),
            F.sum(F.expr("hours / coalesce(order_count, 1)")).alias("allocated_hours"),
        )
    )


def overtime_year_to_date(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    process_id: int = OVERTIME_PROCESS,
) -> DataFrame:
    """Compute monthly and year-to-date net overtime per person, for monitoring annual limits."""
    requests = checkpoint(
        read_requests(spark, source, process_id).select(*PLAN, "steps")
    )
    actuals = _with_actual_times(spark, source, requests, as_of)
    ytd_window = Window.partitionBy("person_id", F.year("month")).orderBy("month")
    return (
        with_net_hours(actuals, _read_break_totals(spark, source, requests, as_of))
        .filter(all_not_null("person_id", "planned_from"))
        .groupBy("person_id", truncate_to_month("planned_from").alias("month"))
        .agg(
            F.count("*").alias("request_count"),
            F.expr("count_if(status <> 'OK') AS flagged_count"),
            _cast_hours(or_zero(F.sum("net_hours"))).alias("net_hours"),
        )
        .withColumn(
            "year_to_date_hours", _cast_hours(F.sum("net_hours").over(ytd_window))
        )
    )


def overtime_cost(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    process_id: int = OVERTIME_PROCESS,
    hours_per_month: int = 174,
    premium_percent: int = 25,
) -> DataFrame:
    """Compute net overtime cost per cost center and month from employee pay plus a premium.

    Uses each person's highest-paid position on the day the overtime starts. Hours with no such
    position are reported as ``unpriced_hours`` and excluded from the cost.
    """
    requests = checkpoint(
        read_requests(spark, source, process_id).select(*PLAN, "steps")
    )
    actuals = _with_actual_times(spark, source, requests, as_of)
    people = read_table(spark, source, "people").withColumnRenamed("id", "person_id")
    daily_overtime = (
        with_net_hours(actuals, _read_break_totals(spark, source, requests, as_of))
        .filter(all_not_null("net_hours"))
        .groupBy("person_id", F.to_date("planned_from").alias("day"))
        .agg(F.sum("net_hours").cast("decimal(14,2)").alias("hours"))
        .join(people, "person_id", "left")
        .withColumn("pay", monthly_pay_on(F.col("day")))
    )
    scaled_cost = sum_or_zero(F.expr("hours * pay * 100")) * (100 + premium_percent)
    cost = divide_and_round(scaled_cost, F.lit(hours_per_month * 100 * 100), 2)
    return daily_overtime.groupBy(
        "cost_center_id", truncate_to_month("day").alias("month")
    ).agg(
        _cast_hours(F.sum("hours")).alias("net_hours"),
        _cast_hours(F.expr("sum(if(pay IS NULL, hours, 0))")).alias("unpriced_hours"),
        cost.cast("decimal(28,2)").alias("cost"),
    )


def _requests_with_batches(
    spark: SparkSession, source: Source, process_id: int
) -> DataFrame:
    """Read requests with their batches, checkpointed so later steps do not reparse attributes."""
    batches = read_table(spark, source, "batches")
    return checkpoint(with_batch(read_requests(spark, source, process_id), batches))


def _with_actual_times(
    spark: SparkSession, source: Source, requests: DataFrame, as_of: datetime
) -> DataFrame:
    departures = find_candidate_departures(
        requests, read_table(spark, source, "attendance_records")
    )
    real_departures = filter_real_punches(requests.select(*PLAN, "steps"), departures)
    return with_actual_times(requests.drop("steps"), real_departures, as_of)


def _read_break_totals(
    spark: SparkSession, source: Source, requests: DataFrame, as_of: datetime
) -> DataFrame:
    person_days = requests.selectExpr("person_id", "date(planned_from) AS work_date")
    return aggregate_breaks(
        read_table(spark, source, "attendance_records"), as_of, person_days
    )


def _build_supply_trace(
    spark: SparkSession, source: Source, requests: DataFrame
) -> SupplyTrace:
    batch_ids = requests.filter(all_not_null("batch_id")).select("batch_id").distinct()
    return SupplyTrace(spark, source, batch_ids)


def _find_unparseable_times(
    spark: SparkSession, source: Source, process_id: int
) -> DataFrame:
    return find_unparseable_planned_times(
        read_table(spark, source, "process_executions"), process_id
    )


def _read_validated_requests(
    spark: SparkSession, source: Source, process_id: int, on_unreadable: FindingsHandler
) -> DataFrame:
    requests, _ = run_concurrently(
        spark,
        lambda: compute_once(
            _requests_with_batches, spark, source, process_id, is_stored=True
        ),
        lambda: on_unreadable(
            compute_once(_find_unparseable_times, spark, source, process_id)
        ),
    )
    return requests


def _trace_requests(
    spark: SparkSession,
    source: Source,
    requests: DataFrame,
    as_of: datetime,
    base_url: str,
) -> DataFrame:
    actuals, supply_summary = run_concurrently(
        spark,
        lambda: _with_actual_times(spark, source, requests, as_of),
        lambda: _build_supply_trace(spark, source, requests).summary(base_url),
    )
    requests_with_reasons = with_reason(
        actuals, read_code_list(spark, source, "OVERTIME_REASON")
    )
    requests_with_names = requests_with_reasons.join(
        read_person_names(spark, source), "person_id", "left"
    )
    return join_lookup(requests_with_names, supply_summary, ["batch_id"])


def _format_report(
    traced_requests: DataFrame, base_url: str, *time_columns: ColumnOrName
) -> DataFrame:
    return traced_requests.orderBy(
        F.desc_nulls_first("created_at"), F.desc("request_id")
    ).select(
        F.col("request_id").cast("string"),
        "ordered_by",
        "first_name",
        "last_name",
        *time_columns,
        "batch_number",
        "batch_id",
        build_entity_url(base_url, "batch", "batch_id").alias("batch_url"),
        F.coalesce("serial_numbers", trim_to_null("machine_serial_number")).alias(
            "serial_numbers"
        ),
        "sales_orders",
        "sales_order_url",
        "reason",
    )


def _cast_hours(hours: Column) -> Column:
    return hours.cast("decimal(18,2)")
