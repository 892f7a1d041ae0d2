"""Currency conversion of ledger postings using point-in-time exchange rates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import YEAR
from plantlytics.functions.numbers import (
    as_money,
    or_zero,
    round_to_decimal,
    sum_or_zero,
)
from plantlytics.functions.times import in_year, timestamp_literal, truncate_to_month
from plantlytics.operators.joins import union_all
from plantlytics.operators.lineage import checkpoint
from plantlytics.operators.running import max_before, with_running_aggregates
from plantlytics.operators.validity import Timeline, resolve_versions
from plantlytics.plans.finance.dimensions import EXPENSE_PREFIX, read_accounts
from plantlytics.plans.finance.ledger import read_postings
from plantlytics.sources.schemas import RATE
from plantlytics.sources.tables import Source, read_code_list

CURRENCY = "EUR"


def build_rate_segments(rates: DataFrame, currency: str) -> DataFrame:
    """Build non-overlapping exchange rate segments for the currency.

    Uses the imported rate, falling back to the fixed rate. A rate of 0 is treated as missing.
    """
    effective_rate = F.expr(
        "coalesce(nullif(imported_rate, 0), nullif(fixed_rate, 0))"
    ).cast(RATE)
    versions = rates.filter(F.col("code") == currency).withColumn(
        "value", effective_rate
    )
    return resolve_versions(versions, ["code"])


def with_rates(postings: DataFrame, rates: DataFrame, currency: str) -> DataFrame:
    """Add the ``rate`` valid at each posting's time, or null. Supports streaming postings."""
    return Timeline(build_rate_segments(rates, currency)).attach(
        postings, "time", "rate"
    )


def aggregate_converted_totals(
    postings_with_rates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate unrounded totals by ``keys`` in the base and reporting currencies.

    The converted total is null if any non-zero amount has no rate, because a partial sum could be
    mistaken for the full total.
    """
    missing_rate_count = F.expr("count_if(amount <> 0 AND rate IS NULL)")
    return postings_with_rates.groupBy(*keys).agg(
        F.sum("amount").alias("spent"),
        F.when(missing_rate_count == 0, F.sum(_converted_amount())).alias(
            "spent_converted"
        ),
        F.count("*").alias("move_count"),
        missing_rate_count.alias("moves_without_rate"),
    )


def converted_moves(
    spark: SparkSession, source: Source, *, currency: str = CURRENCY
) -> DataFrame:
    """Convert every posting to ``currency``. Postings without a rate are kept unconverted."""
    rates = read_code_list(spark, source, "RATE")
    return with_rates(read_postings(spark, source), rates, currency).select(
        "account_id",
        "accounting_document_id",
        "cost_center_id",
        "time",
        "amount",
        "rate",
        round_to_decimal(_converted_amount(), 4, precision=28).alias("converted"),
    )


def monthly_converted_expenses(
    spark: SparkSession, source: Source, *, currency: str = CURRENCY
) -> DataFrame:
    """Aggregate expenses by cost center and month in both currencies, for group reporting."""
    expenses = (
        read_postings(spark, source)
        .filter("time IS NOT NULL")
        .join(read_accounts(spark, source, EXPENSE_PREFIX), "account_id", "left_semi")
        .withColumn("month", truncate_to_month("time"))
    )
    expenses_with_rates = with_rates(
        expenses, read_code_list(spark, source, "RATE"), currency
    )
    return aggregate_converted_totals(
        expenses_with_rates, ["cost_center_id", "month"]
    ).withColumns({name: as_money(name) for name in ("spent", "spent_converted")})


def rate_gaps(
    spark: SparkSession, source: Source, *, year: int = YEAR, currency: str = CURRENCY
) -> DataFrame:
    """Find gaps in the year's rate coverage, with each gap's unconverted posting count and sum."""
    start = timestamp_literal(date(year, 1, 1))
    end = timestamp_literal(date(year + 1, 1, 1))
    rate_segments = build_rate_segments(
        read_code_list(spark, source, "RATE"), currency
    ).filter(F.col("value").isNotNull() & (F.col("valid_from") < end))
    year_end_sentinel = spark.range(1, numPartitions=1).select(end.alias("valid_from"))
    segments_with_sentinel = checkpoint(
        union_all(rate_segments, year_end_sentinel).withColumn("code", F.lit(currency))
    )
    previous_end = max_before(F.coalesce("valid_to", end))
    gaps = (
        with_running_aggregates(
            segments_with_sentinel, ["code"], ["valid_from"], covered_to=previous_end
        )
        .select(F.greatest("covered_to", start), "valid_from")
        .toDF("gap_from", "gap_to")
        .filter("gap_from < gap_to")
    )

    gap_timeline = Timeline(
        gaps.selectExpr("gap_from valid_from", "gap_to valid_to", "gap_from value")
    )
    postings = (
        read_postings(spark, source).filter(in_year("time", year)).filter("amount <> 0")
    )
    unconverted_totals = (
        gap_timeline.attach(postings, "time", "gap_from")
        .groupBy("gap_from")
        .agg(F.count("*").alias("move_count"), sum_or_zero("amount").alias("amount"))
    )
    return gaps.join(unconverted_totals, "gap_from", "left").withColumns(
        {name: or_zero(name) for name in ("move_count", "amount")}
    )


def _converted_amount() -> Column:
    return F.expr("CASE WHEN amount = 0 THEN 0 ELSE amount / rate END")
