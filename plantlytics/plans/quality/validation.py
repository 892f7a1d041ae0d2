"""Type validation for manually entered attributes."""

from pyspark.sql import DataFrame, SparkSession

from plantlytics.operators.joins import union_all
from plantlytics.plans.finance.budgets import find_unparseable_budgets
from plantlytics.plans.production.orders import find_unparseable_serial_ids
from plantlytics.plans.workforce.overtime import (
    OVERTIME_PROCESS,
    find_unparseable_planned_times,
)
from plantlytics.sources.folders import Folder, store_version
from plantlytics.sources.tables import Location, Source, read_code_list, read_table


def attribute_validation(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    process_id: int = OVERTIME_PROCESS,
) -> DataFrame:
    """List the budgets, overtime times and serial number IDs that the reports cannot parse.

    The reports treat these as missing, so they need correcting at the source. Each run stores its
    findings as a new version in ``folder``.
    """
    findings = union_all(
        find_unparseable_budgets(read_code_list(spark, source, "ACCOUNT")),
        find_unparseable_planned_times(
            read_table(spark, source, "process_executions"), process_id
        ),
        find_unparseable_serial_ids(read_table(spark, source, "sales_orders")),
    )
    return store_version(
        findings, Folder.given_or_new(spark, folder, "attribute-findings")
    )
