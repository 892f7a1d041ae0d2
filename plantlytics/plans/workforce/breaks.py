"""Tracked breaks: pairs of LEAVE and ARRIVE punches that are both flagged as a break."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import AS_OF
from plantlytics.functions.columns import all_not_null
from plantlytics.functions.times import MINUTE, timestamp_literal, interval_to_units
from plantlytics.operators.lineage import checkpoint
from plantlytics.operators.running import with_next_row
from plantlytics.plans.workforce.attendance import PERSON_DAY_KEYS
from plantlytics.sources.tables import Source, read_table


def filter_break_punches(punches: DataFrame) -> DataFrame:
    """Return punches of any type that are flagged as a break, with their ``work_date``."""
    break_punches = punches.filter(
        F.col("is_break") & all_not_null("person_id", "time")
    )
    return break_punches.selectExpr(
        "id", "person_id", "date(time) AS work_date", "type", "time"
    )


def pair_breaks(break_punches: DataFrame) -> DataFrame:
    """Add ``returned_at`` to each LEAVE whose next break punch that day is an ARRIVE.

    Any other LEAVE is flagged with ``missing_return``.
    """
    has_return = F.expr("type = 'LEAVE' AND next.type = 'ARRIVE'")
    return (
        with_next_row(break_punches, PERSON_DAY_KEYS, ["time", "id"], "type")
        .withColumn("returned_at", F.when(has_return, F.col("next.time")))
        .withColumn(
            "missing_return", F.expr("type <=> 'LEAVE' AND returned_at IS NULL")
        )
        .drop("next")
    )


def daily_breaks(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate breaks per person and day, and flag days with a missing return punch.

    Durations are summed before being truncated to whole minutes.
    """
    return aggregate_breaks(read_table(spark, source, "attendance_records"), as_of)


def aggregate_breaks(
    punches: DataFrame, as_of: datetime, person_days: DataFrame | None = None
) -> DataFrame:
    """Compute the ``daily_breaks`` rows, optionally restricted to the keys in ``person_days``."""
    break_punches = filter_break_punches(
        punches.filter(F.col("time") <= timestamp_literal(as_of))
    )
    if person_days is not None:
        break_punches = checkpoint(
            break_punches.join(person_days, list(PERSON_DAY_KEYS), "left_semi")
        )
    total_duration = F.sum(F.expr("coalesce(returned_at, time) - time"))
    return (
        pair_breaks(break_punches)
        .groupBy(*PERSON_DAY_KEYS)
        .agg(
            F.count("returned_at").alias("break_count"),
            interval_to_units(total_duration, MINUTE).alias("break_minutes"),
            F.bool_or("missing_return").alias("missing_return"),
        )
    )
