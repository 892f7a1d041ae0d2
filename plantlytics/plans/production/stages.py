"""Performance metrics for production stages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlytics.functions.columns import all_not_null
from plantlytics.functions.numbers import or_zero, sum_or_zero
from plantlytics.functions.text import get_translation
from plantlytics.functions.times import MINUTE, SECOND, elapsed_units, micros_to_units
from plantlytics.operators.joins import join_lookup
from plantlytics.operators.lineage import checkpoint
from plantlytics.operators.ranking import exact_quantiles
from plantlytics.operators.running import (
    max_before,
    with_running_aggregates,
    sum_before,
)
from plantlytics.operators.sizing import broadcast_if_small
from plantlytics.sources.tables import Source, read_code_list, read_work

# Languages for stage group names, in order of preference.
_GROUP_LANGUAGES = ("2", "cz")
OTHER_WORKPLACE = "Other"

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def with_workplace(
    spark: SparkSession, source: Source, records: DataFrame
) -> DataFrame:
    """Add ``workplace``: the stage group name, falling back to the stage code, then "Other"."""
    stages = read_code_list(spark, source, "STAGE").selectExpr(
        "id AS stage_id", "code AS stage_code", "parent_id AS group_id"
    )
    groups = read_code_list(spark, source, "STAGE_GROUP").select(
        F.col("id").alias("group_id"),
        get_translation("name", _GROUP_LANGUAGES).alias("group_name"),
    )
    workplace = F.coalesce("group_name", "stage_code", F.lit(OTHER_WORKPLACE))
    return (
        records.join(stages, "stage_id", "left")
        .join(groups, "group_id", "left")
        .select(*records.columns, workplace.alias("workplace"))
    )


def stage_time_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the WORK and EVIDENCE logs by batch and stage to explain report discrepancies."""
    is_work = F.col("kind") == "WORK"
    duration_micros = elapsed_units("started_at", "finished_at").cast("decimal(20,0)")
    coverage = (
        F.when(F.bool_and(is_work), "WORK_ONLY")
        .when(F.bool_or(is_work), "BOTH")
        .otherwise("EVIDENCE_ONLY")
    )
    return (
        read_work(spark, source, "WORK", "EVIDENCE")
        .groupBy("batch_id", "stage_id")
        .agg(
            coverage.alias("coverage"),
            F.count_if(is_work).alias("work_count"),
            F.count_if(~is_work).alias("evidence_count"),
            sum_or_zero(F.when(is_work, F.col("worker_minutes"))).alias(
                "booked_minutes"
            ),
            micros_to_units(
                or_zero(F.sum(F.when(~is_work, duration_micros))), MINUTE, 1
            ).alias("elapsed_minutes"),
            sum_or_zero(F.when(is_work, F.col("standard_minutes"))).alias(
                "work_standard"
            ),
            sum_or_zero(F.when(~is_work, F.col("standard_minutes"))).alias(
                "evidence_standard"
            ),
        )
    )


def workplace_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly and rolling four-week efficiency (standard / booked minutes) by workplace."""
    records = read_work(spark, source).filter(
        all_not_null("started_at", "standard_minutes") & (F.col("worker_minutes") > 0)
    )
    weekly_totals = (
        with_workplace(spark, source, records)
        .groupBy(
            "workplace", F.trunc(F.to_date("started_at"), "week").alias("week_start")
        )
        .agg(
            F.count("*").alias("record_count"),
            sum_or_zero("worker_minutes").alias("booked_minutes"),
            sum_or_zero("standard_minutes").alias("standard_minutes"),
        )
    )
    workplace_window = Window.partitionBy("workplace").orderBy(
        F.unix_date("week_start")
    )
    four_week_window = workplace_window.rangeBetween(-3 * 7, Window.currentRow)
    rolling_standard = F.sum("standard_minutes").over(four_week_window).cast("double")
    rolling_booked = F.sum("booked_minutes").over(four_week_window).cast("double")
    return weekly_totals.withColumns(
        {
            "efficiency": F.expr("double(standard_minutes) / double(booked_minutes)"),
            "efficiency_4_weeks": rolling_standard / rolling_booked,
        }
    )


def labor_outliers(
    spark: SparkSession, source: Source, *, spreads: int = 3
) -> DataFrame:
    """Find work records whose variance (booked - standard minutes) is an outlier for the stage.

    Outliers lie more than ``spreads`` interquartile ranges outside the quartiles. They are
    usually data entry errors or timers that were left running.
    """
    variances = _read_variances(spark, source).filter(all_not_null("stage_id"))
    quartiles = exact_quantiles(
        variances,
        ["stage_id"],
        "variance_minutes",
        lower_quartile=0.25,
        upper_quartile=0.75,
    )
    margin = F.expr("upper_quartile - lower_quartile") * spreads
    is_high_outlier = F.expr("variance_minutes - upper_quartile") > margin
    is_low_outlier = F.expr("lower_quartile - variance_minutes") > margin
    return (
        join_lookup(variances, broadcast_if_small(quartiles), ["stage_id"])
        .filter(is_high_outlier | is_low_outlier)
        .withColumn("side", F.when(is_high_outlier, "OVER").otherwise("UNDER"))
    )


def approx_variance_quantiles(
    spark: SparkSession, source: Source, *, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median and tail percentiles of booked minus standard minutes per stage.

    Builds mergeable sketches in a single pass, so the records are neither sorted nor shuffled.
    """
    estimates = F.percentile_approx(
        "variance_minutes", list(_PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        _read_variances(spark, source)
        .groupBy("stage_id")
        .agg(
            F.count("*").alias("record_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def stage_queue_times(spark: SparkSession, source: Source) -> DataFrame:
    """Number each batch's stages by earliest start and compute the queue time before each."""
    batch_stages = checkpoint(
        read_work(spark, source)
        .filter(all_not_null("batch_id", "stage_id", "started_at"))
        .groupBy("batch_id", "stage_id")
        .agg(
            F.min("started_at").alias("first_start"),
            F.max("finished_at").alias("last_finish"),
        )
    )
    sort_keys = ["first_start", "stage_id"]
    sequenced = with_running_aggregates(
        batch_stages,
        ["batch_id"],
        sort_keys,
        steps_before=sum_before(F.lit(1)),
        previous=max_before(F.struct(*sort_keys, "last_finish")),
    )
    ready_at = F.col("previous.last_finish")
    return sequenced.select(
        "batch_id",
        "stage_id",
        F.expr("int(steps_before + 1) AS step"),
        "first_start",
        "last_finish",
        F.col("previous.stage_id").alias("previous_stage_id"),
        elapsed_units(ready_at, F.greatest("first_start", ready_at), SECOND).alias(
            "wait_seconds"
        ),
    )


def _read_variances(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_work(spark, source)
        .filter(all_not_null("worker_minutes", "standard_minutes"))
        .selectExpr(
            "id AS record_id",
            "stage_id",
            "worker_minutes - standard_minutes AS variance_minutes",
        )
    )
