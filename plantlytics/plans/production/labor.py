"""Labor variance reports: actual versus standard time.

There are two logs of work on batches. WORK records contain booked minutes. EVIDENCE records are
timed only by their start and finish timestamps. Each has its own report.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import AS_OF, BASE_URL
from plantlytics.functions.numbers import or_zero, round_to_decimal, sum_or_zero
from plantlytics.functions.text import build_entity_url, get_translation
from plantlytics.functions.times import (
    MINUTE,
    units_to_micros,
    elapsed_units,
    in_trailing_days,
    micros_to_units,
    timestamp_literal,
)
from plantlytics.operators.joins import join_lookup, prefilter_by_keys
from plantlytics.plans.production.attribution import (
    PLAN_NUMBER,
    STANDARD_LIMITS,
    Attribution,
    SearchLimits,
)
from plantlytics.plans.production.orders import (
    order_machines,
    find_unparseable_serial_ids,
)
from plantlytics.plans.production.stages import with_workplace
from plantlytics.plans.quality.findings import FindingsHandler, log_findings
from plantlytics.sources.tables import Source, read_person_names, read_table, read_work

# Language keys for product names, in order of preference.
_PRODUCT_LANGUAGES = ("2", "cz", "1")


def labor_variance(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = 30,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Compare the elapsed minutes of recent EVIDENCE records with their batch stage's standard.

    Unfinished work is measured up to ``as_of``. Records with a positive quantity are compared with
    the stage's total standard minutes, including older records; all others are compared with 0.
    """
    evidence = read_work(spark, source, "EVIDENCE")
    stage_keys = ["batch_id", "stage_id"]
    recent_work = evidence.filter(in_trailing_days("started_at", as_of, days))
    # Aggregate and join to avoid skew: a window would put the whole overhead batch in one task.
    standards = (
        prefilter_by_keys(evidence, recent_work.select(*stage_keys))
        .groupBy(*stage_keys)
        .agg(F.sum("standard_minutes").alias("stage_standard"))
    )

    elapsed_micros = elapsed_units(
        "started_at", F.coalesce("finished_at", timestamp_literal(as_of))
    )
    standard_minutes = or_zero(F.when(F.col("quantity") > 0, F.col("stage_standard")))
    return (
        _with_dimension_names(
            spark, source, join_lookup(recent_work, standards, stage_keys), base_url
        )
        .select(
            F.col("id").alias("evidence_id"),
            "first_name",
            "last_name",
            F.col("started_at").alias("start_time"),
            F.col("finished_at").alias("end_time"),
            "real_batch_end_time",
            micros_to_units(elapsed_micros, MINUTE, 1).alias("duration"),
            round_to_decimal(standard_minutes, 1).alias("norm_time"),
            "workplace",
            "quantity",
            "batch_label",
            "batch_url",
            micros_to_units(
                elapsed_micros - units_to_micros(standard_minutes, MINUTE), MINUTE, 1
            ).alias("diff_time"),
        )
        .orderBy(F.desc("start_time"), F.desc("evidence_id"))
    )


def labor_variance_by_order(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = 100,
    base_url: str = BASE_URL,
    limits: SearchLimits = STANDARD_LIMITS,
    on_unreadable: FindingsHandler = log_findings,
) -> DataFrame:
    """Compare booked with standard minutes for recent work, with each record's order and machine.

    The ``assignment_*`` columns describe how the order was attributed. Unmatched work is retained.
    """
    on_unreadable(
        find_unparseable_serial_ids(read_table(spark, source, "sales_orders"))
    )
    recent_work = _read_production_work(spark, source).filter(
        in_trailing_days("started_at", as_of, days)
    )
    orders = _attribute_orders_and_machines(spark, source, recent_work, limits)
    return (
        join_lookup(
            _with_dimension_names(spark, source, recent_work, base_url),
            orders,
            ["batch_id"],
        )
        .select(
            "id",
            "last_name",
            "first_name",
            "workplace",
            "sales_order_id",
            "machine_type",
            "serial_number",
            "assignment_type",
            "assignment_depth",
            "linked_batch_id",
            "assignment_days_difference",
            F.col("started_at").alias("start_time"),
            F.col("finished_at").alias("end_time"),
            "real_batch_end_time",
            round_to_decimal("worker_minutes", 1).alias("duration"),
            round_to_decimal("standard_minutes", 1).alias("norm_time"),
            round_to_decimal(F.expr("worker_minutes - standard_minutes"), 1).alias(
                "diff_time"
            ),
            "quantity",
            "batch_url",
            "batch_label",
        )
        .orderBy(F.desc("start_time"), F.desc("id"))
    )


def order_labor_totals(
    spark: SparkSession, source: Source, *, limits: SearchLimits = STANDARD_LIMITS
) -> DataFrame:
    """Sum the booked and standard minutes for each sales order, over all time.

    ``estimated_minutes`` is the portion of booked minutes with an estimated attribution.
    Unmatched work is aggregated into a row with a null ``sales_order_id``.
    """
    work = _read_production_work(spark, source)
    minute_aggs = {
        "booked_minutes": F.sum("worker_minutes"),
        "standard_minutes": F.sum("standard_minutes"),
        "variance_minutes": F.sum(F.expr("worker_minutes - standard_minutes")),
    }
    batch_totals = work.groupBy("batch_id").agg(
        F.count("*").alias("records"),
        *(expr.alias(name) for name, expr in minute_aggs.items()),
    )
    estimated_minutes = F.when(
        F.col("priority") >= PLAN_NUMBER, F.col("booked_minutes")
    )
    return (
        batch_totals.join(
            _attribute_orders_and_machines(spark, source, work, limits),
            "batch_id",
            "left",
        )
        .groupBy("sales_order_id", "machine_type", "serial_number")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("batch_count"),
            *(sum_or_zero(name).alias(name) for name in minute_aggs),
            sum_or_zero(estimated_minutes).alias("estimated_minutes"),
        )
    )


def _read_production_work(spark: SparkSession, source: Source) -> DataFrame:
    """Read work records that have a person and a batch, excluding packing and shipping."""
    return read_work(spark, source).filter(
        """person_id IS NOT NULL AND batch_id IS NOT NULL
        AND delivery_bill_id IS NULL AND delivery_bill_package_id IS NULL"""
    )


def _attribute_orders_and_machines(
    spark: SparkSession, source: Source, work: DataFrame, limits: SearchLimits
) -> DataFrame:
    best_orders = Attribution(
        spark, source, limits, work.select("batch_id").distinct()
    ).best()
    return best_orders.join(order_machines(spark, source), "sales_order_id", "left")


def _with_dimension_names(
    spark: SparkSession, source: Source, records: DataFrame, base_url: str
) -> DataFrame:
    """Enrich records with person, workplace, batch and product names, keeping unmatched rows."""
    batches = read_table(spark, source, "batches").selectExpr(
        "id AS batch_id", "number", "goods_id", "finished_at AS real_batch_end_time"
    )
    goods = read_table(spark, source, "goods").selectExpr(
        "id AS goods_id", "code", "name"
    )
    empty_string = F.lit("")
    number = F.coalesce("number", empty_string)
    code = F.coalesce("code", empty_string)
    name = F.coalesce(get_translation("name", _PRODUCT_LANGUAGES), "name", empty_string)
    return (
        with_workplace(spark, source, records)
        .join(read_person_names(spark, source), "person_id", "left")
        .join(batches, "batch_id", "left")
        .join(goods, "goods_id", "left")
        .withColumns(
            {
                "batch_label": F.concat_ws(" ", number, code, name),
                "batch_url": build_entity_url(base_url, "batch", number),
            }
        )
    )
