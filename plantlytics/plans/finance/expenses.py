"""External expense reports by cost center."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import YEAR
from plantlytics.functions.columns import is_not_true
from plantlytics.functions.numbers import sum_or_zero
from plantlytics.functions.text import contains_any, get_translation, starts_with_any
from plantlytics.functions.times import in_year, timestamp_literal
from plantlytics.operators.joins import join_lookup
from plantlytics.operators.lineage import checkpoint
from plantlytics.operators.ranking import top_per_group
from plantlytics.plans.finance.budgets import BudgetScope
from plantlytics.plans.finance.dimensions import (
    EXPENSE_PREFIX,
    MANAGED_CENTERS,
    CenterSelection,
)
from plantlytics.plans.finance.ledger import read_postings
from plantlytics.sources.tables import Source, read_code_list, read_table

# Expense accounts with no supplier invoices: wages, statutory insurance, social costs,
# depreciation and exchange losses.
EXCLUDED_PREFIXES = ("521", "524", "527", "551", "563")
# A document type is internal if its name contains this keyword.
INTERNAL_WORD = "interní"
UNKNOWN_SUPPLIER = "Unknown supplier"


@dataclass(frozen=True)
class ExpensePeriod:
    """Expense reporting period, with inclusive start and end timestamps."""

    start: datetime
    end: datetime

    @classmethod
    def of_year(cls, year: int) -> "ExpensePeriod":
        """Return the standard annual period, which ends at 00:00 on 31 December."""
        return cls(datetime(year, 1, 1), datetime(year, 12, 31))


CURRENT_PERIOD = ExpensePeriod.of_year(YEAR)


def cost_center_expenses(
    spark: SparkSession,
    source: Source,
    *,
    period: ExpensePeriod = CURRENT_PERIOD,
    centers: CenterSelection = MANAGED_CENTERS,
    excluded_prefixes: Sequence[str] = EXCLUDED_PREFIXES,
) -> DataFrame:
    """List external supplier debits by cost center, with their document details."""
    sort_cols = map(F.asc_nulls_last, ["cost_center", "posted_on", "document_number"])
    return _read_expense_lines(
        spark, source, period, centers, excluded_prefixes
    ).orderBy(*sort_cols)


def top_suppliers(
    spark: SparkSession,
    source: Source,
    *,
    count: int = 10,
    period: ExpensePeriod = CURRENT_PERIOD,
    centers: CenterSelection = MANAGED_CENTERS,
    excluded_prefixes: Sequence[str] = EXCLUDED_PREFIXES,
) -> DataFrame:
    """Rank each cost center's top suppliers, with their share of its total external expenses."""
    supplier_totals = checkpoint(
        _read_expense_lines(spark, source, period, centers, excluded_prefixes)
        .groupBy("cost_center", "supplier")
        .agg(
            F.count("*").alias("posting_count"),
            sum_or_zero("net_amount").alias("net_amount"),
        )
    )
    center_totals = supplier_totals.groupBy("cost_center").agg(
        F.sum("net_amount").alias("center_total")
    )
    ranked = top_per_group(
        supplier_totals,
        ["cost_center"],
        [F.desc("net_amount"), "supplier"],
        count,
        "supplier_rank",
    )
    return join_lookup(ranked, center_totals, ["cost_center"]).selectExpr(
        "cost_center",
        "supplier",
        "supplier_rank",
        "posting_count",
        "net_amount",
        "double(net_amount) / double(center_total) AS share",
    )


def expense_report_bridge(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    centers: CenterSelection = MANAGED_CENTERS,
    excluded_prefixes: Sequence[str] = EXCLUDED_PREFIXES,
) -> DataFrame:
    """Reconcile the totals of ``budget_drawdown`` and ``cost_center_expenses``.

    Each posting that counts against a budget is labeled LISTED if the expense report includes
    it, or with the first matching exclusion reason otherwise.
    """
    postings = read_postings(spark, source).filter(in_year("time", year))
    reason = (
        F.when(~F.col("account_number").startswith(EXPENSE_PREFIX), "SUBSIDY_ACCOUNT")
        .when(starts_with_any("account_number", excluded_prefixes), "EXCLUDED_ACCOUNT")
        .when(is_not_true(F.col("debit_amount") > 0), "NO_DEBIT")
        .when(F.col("is_external").isNull(), "NO_DOCUMENT")
        .when(~F.col("is_external"), "INTERNAL_OR_UNTYPED")
        .when(
            F.col("time") > timestamp_literal(ExpensePeriod.of_year(year).end),
            "AFTER_CUTOFF",
        )
        .otherwise("LISTED")
    )
    return (
        BudgetScope.read(spark, source, centers)
        .covered(postings)
        .join(_read_active_documents(spark, source), "accounting_document_id", "left")
        .groupBy("center_id", reason.alias("reason"))
        .agg(
            F.count("*").alias("move_count"),
            sum_or_zero("debit_amount").alias("debit"),
            sum_or_zero("amount").alias("net_amount"),
        )
    )


def _read_active_documents(spark: SparkSession, source: Source) -> DataFrame:
    type_name = get_translation("name")
    document_types = read_code_list(spark, source, "DOCUMENT_TYPE").select(
        F.col("id").alias("accounting_document_type_id"),
        type_name.alias("document_type"),
        contains_any(type_name, [INTERNAL_WORD]).alias("is_internal"),
    )
    return (
        read_table(spark, source, "accounting_documents")
        .filter("NOT deleted")
        .join(document_types, "accounting_document_type_id", "left")
        .select(
            F.col("id").alias("accounting_document_id"),
            F.col("is_internal").eqNullSafe(False).alias("is_external"),
            "document_number",
            F.col("received_document_number").alias("payment_reference"),
            "document_type",
            F.coalesce("address_name", "company_name", F.lit(UNKNOWN_SUPPLIER)).alias(
                "supplier"
            ),
            F.col("issue_date").alias("issued_on"),
            F.col("due_date").alias("due_on"),
        )
    )


def _read_expense_lines(
    spark: SparkSession,
    source: Source,
    period: ExpensePeriod,
    centers: CenterSelection,
    excluded_prefixes: Sequence[str],
) -> DataFrame:
    scope = BudgetScope.read(spark, source, centers)
    accounts = scope.accounts.filter(
        F.col("account_number").startswith(EXPENSE_PREFIX)
        & ~starts_with_any("account_number", excluded_prefixes)
    )
    # Join the code lists first to filter the postings before the large join with the documents.
    return (
        read_postings(spark, source)
        .filter("debit_amount > 0")
        .filter(
            F.col("time").between(
                timestamp_literal(period.start), timestamp_literal(period.end)
            )
        )
        .join(scope.centers, F.expr("cost_center_id = center_id"))
        .join(accounts, "account_id")
        .join(
            _read_active_documents(spark, source).filter("is_external"),
            "accounting_document_id",
        )
        .select(
            "document_number",
            "payment_reference",
            "document_type",
            "supplier",
            F.concat("code", F.lit("  "), "title").alias("cost_center"),
            "account_number",
            "account_name",
            F.to_date("time").alias("posted_on"),
            "issued_on",
            "due_on",
            get_translation("text").alias("detail"),
            F.col("debit_amount").alias("net_amount"),
        )
    )
