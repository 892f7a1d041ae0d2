"""Forecast year-end spend for each budget line."""

import math
from datetime import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlytics.defaults import AS_OF
from plantlytics.functions.numbers import as_money, or_zero
from plantlytics.functions.times import (
    DAY,
    MICROSECOND,
    elapsed_units,
    in_year,
    timestamp_literal,
)
from plantlytics.plans.finance.budgets import BUDGET_LINE_KEYS, BudgetScope
from plantlytics.plans.finance.dimensions import MANAGED_CENTERS, CenterSelection
from plantlytics.plans.finance.ledger import read_postings
from plantlytics.sources.tables import Source

_DAYS_PER_YEAR = 365
# Pseudo-count of postings that shrinks each account's seasonal factor towards 1.
_PRIOR_POSTINGS = 20


def year_end_spend_forecast(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    centers: CenterSelection = MANAGED_CENTERS,
    half_life_days: float = 120.0,
    confidence: float = 0.8,
) -> DataFrame:
    """Forecast each budget line's spend for the year of ``as_of`` and flag overruns.

    Uses all postings up to ``as_of``. Each line is extrapolated from its daily rate since its first
    posting, exponentially weighted with a half-life of ``half_life_days``. A line with n postings
    is assumed to have been active for at least 1/n of a year, so a single invoice is treated as
    annual. The rate is scaled by the account's seasonal factor: the ratio of actual postings in the
    same period last year to the number expected from the rate at that time.

    ``forecast_low`` and ``forecast_high`` form an approximate prediction interval at the given
    confidence, assuming postings arrive independently. ``outlook`` is NOT_SET without a budget,
    EXCEEDED if spend to date exceeds the budget, LIKELY_TO_EXCEED if the forecast does, AT_RISK if
    the upper bound does, and ON_TRACK otherwise.
    """
    scope = BudgetScope.read(spark, source, centers)
    days_left = (datetime(as_of.year + 1, 1, 1) - as_of) / DAY
    decay = math.log(2) / half_life_days
    postings = scope.covered(read_postings(spark, source))
    history = _aggregate_weighted_history(postings, as_of, days_left, decay)

    def compute_weighted_days(days: Column) -> Column:
        return -F.expm1(-decay * F.greatest(days, F.lit(1.0))) / decay

    def estimate_active_days(days_ago: int, count_col: str) -> Column:
        # Assume the line became active one mean inter-arrival time before its first posting.
        scaled_age = (F.col("oldest_age") - days_ago) * (F.col(count_col) + 1)
        return F.try_divide(F.greatest(scaled_age, F.lit(_DAYS_PER_YEAR)), count_col)

    # Only lines that were active a year ago contribute to seasonality.
    # The number of cost centers bounds the window partition size.
    account_window = Window.partitionBy("account_id")
    was_active = F.col("postings_a_year_ago") > 0
    prior_year_rate = F.col("weight_a_year_ago") / compute_weighted_days(
        estimate_active_days(_DAYS_PER_YEAR, "postings_a_year_ago")
    )
    actual_count, expected_count = (
        or_zero(F.sum(F.when(was_active, count)).over(account_window))
        for count in (F.col("postings_in_season"), prior_year_rate * days_left)
    )
    seasonal_factor = (actual_count + _PRIOR_POSTINGS) / (
        expected_count + _PRIOR_POSTINGS
    )

    # Total variance is the variance of future postings plus that of the estimated rate, which is
    # higher for lines with a shorter history.
    active_days = estimate_active_days(0, "postings")
    scale = seasonal_factor * days_left / compute_weighted_days(active_days)
    mean_weight = (1 + F.exp(-decay * active_days)) / 2
    stddev = F.sqrt(F.col("weighted_squares") * scale * (1 + scale * mean_weight))
    line_forecasts = history.select(
        *BUDGET_LINE_KEYS,
        "spent",
        (F.col("weighted_amount") * scale).alias("to_come"),
        (stddev * NormalDist().inv_cdf((1 + confidence) / 2)).alias("margin"),
    )

    # Clamp the remaining-spend interval at zero: postings may stop, but the sign cannot flip.
    spent, remaining_spend, margin = map(or_zero, ("spent", "to_come", "margin"))
    lower_bound = F.greatest(remaining_spend - margin, F.when(remaining_spend >= 0, 0))
    upper_bound = F.least(remaining_spend + margin, F.when(remaining_spend < 0, 0))
    outlook = (
        F.when(F.col("budget").isNull(), "NOT_SET")
        .when(F.expr("spent_to_date > budget"), "EXCEEDED")
        .when(F.expr("forecast > budget"), "LIKELY_TO_EXCEED")
        .when(F.expr("forecast_high > budget"), "AT_RISK")
        .otherwise("ON_TRACK")
    )
    return (
        scope.budgets(as_of.year)
        .join(line_forecasts, BUDGET_LINE_KEYS, "full")
        .filter("budget IS NOT NULL OR spent IS NOT NULL")
        .select(
            *BUDGET_LINE_KEYS,
            as_money("budget").alias("budget"),
            as_money(spent).alias("spent_to_date"),
            as_money(spent + remaining_spend).alias("forecast"),
            as_money(spent + lower_bound).alias("forecast_low"),
            as_money(spent + upper_bound).alias("forecast_high"),
        )
        .withColumn("outlook", outlook)
    )


def _aggregate_weighted_history(
    postings: DataFrame, as_of: datetime, days_left: float, decay: float
) -> DataFrame:
    """Aggregate the forecast inputs for each budget line in a single pass over the postings."""
    age = F.col("age")
    amount = F.col("amount").cast("double")
    in_season = (age < _DAYS_PER_YEAR) & (age > _DAYS_PER_YEAR - days_left)

    def compute_weight(days_ago: int) -> Column:
        return F.when(age >= days_ago, F.exp((days_ago - age) * decay)).otherwise(0.0)

    return (
        postings.filter(F.col("time") <= timestamp_literal(as_of))
        .withColumn(
            "age", elapsed_units("time", timestamp_literal(as_of)) / (DAY / MICROSECOND)
        )
        .groupBy(*BUDGET_LINE_KEYS)
        .agg(
            F.sum(F.when(in_year("time", as_of.year), F.col("amount"))).alias("spent"),
            F.sum(compute_weight(0) * amount).alias("weighted_amount"),
            F.sum(compute_weight(0) * amount * amount).alias("weighted_squares"),
            F.sum(compute_weight(_DAYS_PER_YEAR)).alias("weight_a_year_ago"),
            F.count("*").alias("postings"),
            F.count_if(age >= _DAYS_PER_YEAR).alias("postings_a_year_ago"),
            F.count_if(in_season).alias("postings_in_season"),
            F.max(age).alias("oldest_age"),
        )
    )
