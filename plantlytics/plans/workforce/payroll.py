"""Payroll calculations based on employment contracts."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import AS_OF, YEAR
from plantlytics.functions.numbers import SUM_DECIMAL_TYPE, or_zero, sum_or_zero
from plantlytics.functions.text import get_translation
from plantlytics.functions.times import (
    in_year,
    timestamp_literal,
    truncate_to_month,
    months_of_year,
)
from plantlytics.operators.joins import union_all
from plantlytics.plans.finance.dimensions import WAGE_PREFIX, read_accounts
from plantlytics.plans.finance.ledger import read_postings
from plantlytics.sources.tables import Source, read_table


def monthly_pay_on(day: Column) -> Column:
    """Return the pay of a ``people`` row's highest-paid position on ``day``, or null if none."""

    def get_max_pay(contract: Column) -> Column:
        is_effective = day.between(
            F.coalesce(contract.valid_from, day), F.coalesce(contract.valid_to, day)
        )
        max_pay = F.array_max(F.transform(contract.job_positions, _total_pay))
        return F.when(is_effective & ~contract.deleted, max_pay)

    return F.array_max(F.transform("contracts", get_max_pay))


def payroll_roster(
    spark: SparkSession, source: Source, *, as_of: datetime | date = AS_OF
) -> DataFrame:
    """List the monthly pay of each job position on a contract that has not expired by ``as_of``.

    Future-dated contracts are included. If the base wage is null, the total is null rather than 0.
    """
    as_of_date = F.to_date(timestamp_literal(as_of))
    return (
        _get_active_contracts(read_table(spark, source, "people"))
        .filter(F.col("valid_to").isNull() | (F.col("valid_to") >= as_of_date))
        .withColumn("job", F.explode("job_positions"))
        .filter("job IS NOT NULL")
        .select(
            F.col("firstname").alias("first_name"),
            F.col("lastname").alias("last_name"),
            F.coalesce(
                get_translation("job.name", ["cs"]), "job.name_in_contract"
            ).alias("position"),
            F.col("job.wage").alias("base_wage"),
            or_zero("job.wage_variable_component1").alias("variable_1"),
            or_zero("job.wage_variable_component2").alias("variable_2"),
            _total_pay(F.col("job")).alias("total_pay"),
            "valid_from",
        )
        .orderBy(F.asc_nulls_last("last_name"), F.asc_nulls_last("first_name"))
    )


def payroll_against_ledger(
    spark: SparkSession, source: Source, *, year: int = YEAR
) -> DataFrame:
    """Reconcile contracted pay with wages posted to the ledger, per cost center and month.

    A contract counts toward a month if it is effective on the first day of that month.
    """
    contract_pay = (
        _get_active_contracts(read_table(spark, source, "people"))
        .withColumn("job", F.explode_outer("job_positions"))
        .withColumns(
            {"pay": _total_pay(F.col("job")), "month": F.explode(months_of_year(year))}
        )
        .filter(
            "month BETWEEN coalesce(valid_from, month) AND coalesce(valid_to, month)"
        )
        .select("cost_center_id", "month", "person_id", "pay")
    )
    wage_postings = (
        read_postings(spark, source)
        .filter(in_year("time", year))
        .join(read_accounts(spark, source, WAGE_PREFIX), "account_id", "left_semi")
        .select("cost_center_id", truncate_to_month("time").alias("month"), "amount")
    )
    return (
        union_all(contract_pay, wage_postings)
        .groupBy("cost_center_id", "month")
        .agg(
            F.count_distinct("person_id").alias("headcount"),
            sum_or_zero("pay").alias("contract_pay"),
            sum_or_zero("amount").alias("ledger_wages"),
        )
        .withColumn(
            "difference", F.expr("ledger_wages - contract_pay").cast(SUM_DECIMAL_TYPE)
        )
    )


def _get_active_contracts(people: DataFrame) -> DataFrame:
    return people.selectExpr(
        "id AS person_id",
        "firstname",
        "lastname",
        "cost_center_id",
        "inline(contracts)",
    ).filter("NOT deleted")


def _total_pay(job: Column) -> Column:
    return (
        job.wage
        + or_zero(job.wage_variable_component1)
        + or_zero(job.wage_variable_component2)
    )
