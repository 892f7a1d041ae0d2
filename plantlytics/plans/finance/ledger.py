"""Ledger postings and month-end close checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlytics.functions.columns import all_not_null
from plantlytics.functions.numbers import or_zero, sum_or_zero
from plantlytics.functions.text import trim_to_null
from plantlytics.functions.times import truncate_to_month
from plantlytics.operators.joins import join_lookup, union_all
from plantlytics.plans.finance.dimensions import EXPENSE_PREFIX, read_accounts
from plantlytics.sources.tables import Source, read_table


def get_active_postings(moves: DataFrame) -> DataFrame:
    """Keep accounting moves where ``deleted`` is false and add ``amount`` (debit minus credit)."""
    amount = or_zero("debit_amount") - or_zero("credit_amount")
    return moves.filter("NOT deleted").drop("deleted").withColumn("amount", amount)


def read_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Read active postings. There is no primary key; identical rows are separate postings."""
    return get_active_postings(read_table(spark, source, "accounting_moves"))


def trial_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the opening balance, turnover and closing balance per account and active month."""
    monthly_totals = (
        read_postings(spark, source)
        .filter(all_not_null("time"))
        .groupBy("account_id", truncate_to_month("time").alias("month"))
        .agg(
            sum_or_zero("debit_amount").alias("debit"),
            sum_or_zero("credit_amount").alias("credit"),
            sum_or_zero("amount").alias("change"),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("month")
    prior_months_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    return monthly_totals.join(
        read_accounts(spark, source), "account_id", "left"
    ).select(
        "account_id",
        "month",
        "account_number",
        or_zero(F.sum("change").over(prior_months_window)).alias("opening"),
        "debit",
        "credit",
        F.sum("change").over(account_window).alias("closing"),
    )


def document_posting_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find documents with unbalanced, missing or orphaned postings."""
    postings = (
        read_postings(spark, source)
        .filter(all_not_null("accounting_document_id"))
        .selectExpr(
            "accounting_document_id AS id", "debit_amount", "credit_amount", "amount"
        )
    )
    documents = read_table(spark, source, "accounting_documents").selectExpr(
        "id", "deleted <=> false AS live"
    )
    problem = (
        F.when(F.col("live").isNull(), "UNKNOWN_DOCUMENT")
        .when(F.expr("NOT live AND move_count > 0"), "DELETED_DOCUMENT")
        .when(F.expr("live AND move_count = 0"), "NO_POSTINGS")
        .when(F.expr("debit <> credit"), "UNBALANCED")
    )
    return (
        union_all(postings, documents)
        .groupBy(F.col("id").alias("document_id"))
        .agg(
            F.bool_or("live").alias("live"),
            F.count("amount").alias("move_count"),
            sum_or_zero("debit_amount").alias("debit"),
            sum_or_zero("credit_amount").alias("credit"),
        )
        .select(
            "document_id", problem.alias("problem"), "move_count", "debit", "credit"
        )
        .filter(all_not_null("problem"))
    )


def duplicate_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate supplier invoices and the expense booked on each duplicate.

    Documents are duplicates if they share a partner and supplier invoice number, ignoring case
    and surrounding spaces. The document with the lowest id is treated as the original.
    """
    invoice_keys = ["company_id", "address_id", "reference"]
    invoices = (
        read_table(spark, source, "accounting_documents")
        .filter("NOT deleted AND coalesce(company_id, address_id) IS NOT NULL")
        .select(
            F.col("id").alias("document_id"),
            "company_id",
            F.when(F.col("company_id").isNull(), F.col("address_id")).alias(
                "address_id"
            ),
            F.lower(trim_to_null("received_document_number")).alias("reference"),
        )
        .filter(all_not_null("reference"))
    )
    originals = (
        invoices.groupBy(*invoice_keys)
        .agg(F.min("document_id").alias("original_id"), F.count("*").alias("entries"))
        .filter("entries > 1")
    )
    expenses = (
        read_postings(spark, source)
        .join(read_accounts(spark, source, EXPENSE_PREFIX), "account_id", "left_semi")
        .groupBy(F.col("accounting_document_id").alias("document_id"))
        .agg(sum_or_zero("amount").alias("expense"))
    )
    return (
        join_lookup(invoices, originals, invoice_keys, "inner")
        .filter("document_id <> original_id")
        .join(expenses, "document_id", "left")
        .select(
            "document_id",
            "original_id",
            "reference",
            or_zero("expense").alias("expense"),
        )
    )
