"""Annual budget vs. actual spend reports.

A budget line is identified by a cost center and an account. Its budget is entered manually in the
account's attributes, under a key containing the year and the cost center code.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlytics.defaults import YEAR
from plantlytics.functions.attributes import (
    parse_attribute_map,
    is_number,
    parse_number,
)
from plantlytics.functions.columns import all_not_null
from plantlytics.functions.numbers import (
    SUM_DECIMAL_TYPE,
    as_money,
    or_zero,
    round_to_decimal,
    divide_and_round,
)
from plantlytics.functions.text import trim_to_null
from plantlytics.functions.times import in_year, truncate_to_month, months_of_year
from plantlytics.plans.finance.currency import (
    CURRENCY,
    aggregate_converted_totals,
    with_rates,
)
from plantlytics.plans.finance.dimensions import (
    MANAGED_CENTERS,
    CenterSelection,
    classify_accounts,
    select_cost_centers,
)
from plantlytics.plans.finance.ledger import read_postings
from plantlytics.plans.quality.findings import (
    FindingsHandler,
    to_findings,
    log_findings,
)
from plantlytics.sources.tables import Source, read_code_list

# Budget attributes are named rozpocet_<year>_<cost center code>.
BUDGET_PREFIX = "rozpocet_"

BUDGET_LINE_KEYS = ["center_id", "account_id"]


@dataclass(frozen=True)
class BudgetScope:
    """The cost centers and accounts included in budget tracking."""

    centers: DataFrame
    accounts: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, source: Source, centers: CenterSelection
    ) -> "BudgetScope":
        """Load the scope for the selected cost centers."""
        return cls(
            select_cost_centers(read_code_list(spark, source, "COST_CENTER"), centers),
            classify_accounts(read_code_list(spark, source, "ACCOUNT")),
        )

    def budgets(self, year: int) -> DataFrame:
        """Return the lines that have a ``budget`` for the year.

        Zero is a valid budget; blank or unparseable values are dropped. Only existing attributes
        are exploded, which avoids a cross join of cost centers and accounts.
        """
        attributes = self.accounts.select(
            "account_id", F.posexplode(parse_attribute_map("free_attributes"))
        )
        budget_key = F.concat(F.lit(f"{BUDGET_PREFIX}{year}_"), F.trim("code"))
        return (
            attributes.join(
                self.centers.select("center_id", budget_key.alias("key")), "key"
            )
            .groupBy(*BUDGET_LINE_KEYS)
            .agg(parse_number(F.max_by("value", "pos")).alias("budget"))
            .filter(all_not_null("budget"))
        )

    def covered(self, postings: DataFrame) -> DataFrame:
        """Return the in-scope postings, with ``center_id`` and ``account_number``."""
        return (
            postings.withColumnRenamed("cost_center_id", "center_id")
            .join(self.centers.select("center_id"), "center_id")
            .join(self.accounts.select("account_id", "account_number"), "account_id")
        )


def find_unparseable_budgets(accounts: DataFrame) -> DataFrame:
    """Return findings for non-blank, non-numeric budget attributes across all years."""
    return _budget_findings(accounts, ~is_number("value"))


def find_invalid_budgets(accounts: DataFrame) -> DataFrame:
    """Return findings for budgets that are unparseable or overflow the amount type."""
    return _budget_findings(accounts, parse_number("value").isNull())


def _budget_findings(accounts: DataFrame, is_invalid: Column) -> DataFrame:
    """Return findings for invalid, non-blank budgets, using the last value of a duplicate key."""
    budget_values = (
        accounts.select("id", F.posexplode(parse_attribute_map("free_attributes")))
        .filter(F.col("key").startswith(BUDGET_PREFIX))
        .groupBy("id", "key")
        .agg(F.max_by("value", "pos").alias("value"))
    )
    invalid_df = budget_values.filter(trim_to_null("value").isNotNull() & is_invalid)
    return to_findings(invalid_df, "code_lists", "NUMBER")


def budget_vs_actual(
    budgets: DataFrame, totals: DataFrame, how: str = "full"
) -> DataFrame:
    """Compare budgets with ``aggregate_converted_totals`` output. Status uses unrounded amounts."""
    budget, spent = F.col("budget"), or_zero("spent")
    status = (
        F.when(budget.isNull(), "NOT_SET")
        .when(spent > budget, "EXCEEDED")
        .when(spent == budget, "EXHAUSTED")
        .otherwise("WITHIN_BUDGET")
    )
    return budgets.join(totals, BUDGET_LINE_KEYS, how).select(
        *BUDGET_LINE_KEYS,
        as_money(budget).alias("budget"),
        as_money(spent).alias("spent"),
        as_money(budget - spent).alias("remaining"),
        as_money(divide_and_round(spent * 100, budget, 2)).alias("spent_percent"),
        status.alias("status"),
        as_money(F.expr("if(move_count IS NULL, 0, spent_converted)")).alias(
            "spent_converted"
        ),
        or_zero("move_count").alias("move_count"),
        or_zero("moves_without_rate").alias("moves_without_rate"),
    )


def budget_drawdown(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    centers: CenterSelection = MANAGED_CENTERS,
    currency: str = CURRENCY,
    on_unreadable: FindingsHandler = log_findings,
) -> DataFrame:
    """Compare each line's annual budget with its spend in the base and reporting currencies.

    Includes both budgets without spend and spend without a budget. Spend is debit minus credit
    over all postings, including wages, internal documents and postings without a document, so it
    differs from ``cost_center_expenses``; ``expense_report_bridge`` reconciles the two.
    """
    on_unreadable(find_invalid_budgets(read_code_list(spark, source, "ACCOUNT")))
    scope = BudgetScope.read(spark, source, centers)
    postings = scope.covered(read_postings(spark, source).filter(in_year("time", year)))
    postings_with_rates = with_rates(
        postings, read_code_list(spark, source, "RATE"), currency
    )
    budget_lines = budget_vs_actual(
        scope.budgets(year),
        aggregate_converted_totals(postings_with_rates, BUDGET_LINE_KEYS),
    )
    return (
        budget_lines.join(scope.centers, "center_id")
        .join(scope.accounts, "account_id")
        .select(
            *BUDGET_LINE_KEYS,
            F.lit(year).alias("year"),
            F.trim("code").alias("center_code"),
            F.expr("concat(trim(code), '  ', coalesce(title, ''))").alias(
                "cost_center"
            ),
            "account_number",
            "account_name",
            "category",
            *budget_lines.drop(*BUDGET_LINE_KEYS).columns,
        )
        .orderBy(F.asc_nulls_last("center_code"), "account_number", *BUDGET_LINE_KEYS)
    )


def monthly_budget_burn(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    centers: CenterSelection = MANAGED_CENTERS,
    on_unreadable: FindingsHandler = log_findings,
) -> DataFrame:
    """Report each budget's burn for all twelve months and flag the first month it is exceeded."""
    on_unreadable(find_invalid_budgets(read_code_list(spark, source, "ACCOUNT")))
    scope = BudgetScope.read(spark, source, centers)
    monthly_spend = (
        scope.covered(read_postings(spark, source).filter(in_year("time", year)))
        .groupBy(*BUDGET_LINE_KEYS, truncate_to_month("time").alias("month"))
        .agg(F.sum("amount").alias("spent"))
    )
    line_window = Window.partitionBy(*BUDGET_LINE_KEYS)
    spent_to_date = or_zero(F.sum("spent").over(line_window.orderBy("month"))).cast(
        "decimal(30,4)"
    )
    first_exceeded_month = F.min(
        F.when(F.expr("to_date > budget"), F.col("month"))
    ).over(line_window)
    return (
        scope.budgets(year)
        .withColumn("month", F.explode(months_of_year(year)))
        .join(monthly_spend, [*BUDGET_LINE_KEYS, "month"], "left")
        .withColumn("to_date", spent_to_date)
        .select(
            *BUDGET_LINE_KEYS,
            "month",
            or_zero("spent").cast(SUM_DECIMAL_TYPE).alias("spent"),
            F.col("to_date").cast(SUM_DECIMAL_TYPE).alias("spent_to_date"),
            round_to_decimal(F.expr("budget - to_date"), 4, precision=38).alias(
                "remaining"
            ),
            F.col("month").eqNullSafe(first_exceeded_month).alias("first_exceeded"),
        )
    )
