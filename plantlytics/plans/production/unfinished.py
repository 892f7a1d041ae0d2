"""Work-in-progress (WIP) labor in unfinished batches at month-end close."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import YEAR
from plantlytics.functions.columns import is_not_true
from plantlytics.functions.numbers import sum_or_zero
from plantlytics.functions.times import (
    timestamp_literal,
    truncate_to_month,
    months_of_year,
)
from plantlytics.plans.production.attribution import (
    STANDARD_LIMITS,
    Attribution,
    SearchLimits,
)
from plantlytics.sources.tables import Source, read_table, read_work

_MINUTE_COLUMNS = ("booked_minutes", "standard_minutes")


def work_in_progress(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    limits: SearchLimits = STANDARD_LIMITS
) -> DataFrame:
    """Aggregate labor in unfinished production batches at each month end, by sales order.

    The cutoff is the start of the next month. A batch is open if it was created but not finished
    before the cutoff. Its totals include all work started by then, including in prior years. Each
    batch is attributed to its ``best_order``; unattributed batches share one row per month.
    """
    open_batches = (
        read_table(spark, source, "batches")
        .filter("production_batch")
        .withColumn("month", F.explode(months_of_year(year)))
        .filter(truncate_to_month("created_at") <= F.col("month"))
        .filter(is_not_true(truncate_to_month("finished_at") <= F.col("month")))
        .selectExpr("id AS batch_id", "month", "created_at")
    )
    orders = Attribution(spark, source, limits, open_batches.select("batch_id")).best()
    join_condition = F.expr("worked_on = batch_id AND worked_in <= month")
    work_totals = [
        F.max("last_work_at").alias("last_work_at"),
        *(sum_or_zero(name).alias(name) for name in _MINUTE_COLUMNS),
    ]
    return (
        open_batches.join(
            _aggregate_monthly_work(spark, source, year), join_condition, "left"
        )
        .groupBy(*open_batches.columns)
        .agg(*work_totals)
        .join(orders.select("batch_id", "sales_order_id"), "batch_id", "left")
        .groupBy("month", "sales_order_id")
        .agg(
            F.count("*").alias("open_batches"),
            F.count("last_work_at").alias("started_batches"),
            F.min("created_at").alias("oldest_created_at"),
            *work_totals,
        )
    )


def _aggregate_monthly_work(
    spark: SparkSession, source: Source, year: int
) -> DataFrame:
    """Aggregate work to at most 12 monthly rows per batch, rolling prior years into January."""
    month = F.greatest(truncate_to_month("started_at"), F.lit(date(year, 1, 1)))
    return (
        read_work(spark, source)
        .filter(F.col("started_at") < timestamp_literal(date(year + 1, 1, 1)))
        .groupBy(F.col("batch_id").alias("worked_on"), month.alias("worked_in"))
        .agg(
            F.max("started_at").alias("last_work_at"),
            F.sum("worker_minutes").alias("booked_minutes"),
            F.sum("standard_minutes").alias("standard_minutes"),
        )
    )
