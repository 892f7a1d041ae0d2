"""Run and publish the standard report suite for a single as-of timestamp."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import AS_OF
from plantlytics.functions.times import timestamp_literal
from plantlytics.operators.joins import union_all
from plantlytics.operators.lineage import checkpoint, run_concurrently
from plantlytics.operators.profiles import profile_columns
from plantlytics.plans.finance.budgets import budget_drawdown
from plantlytics.plans.finance.expenses import ExpensePeriod, cost_center_expenses
from plantlytics.plans.production.labor import labor_variance, labor_variance_by_order
from plantlytics.plans.quality.findings import FindingsHandler
from plantlytics.plans.warehouse.transfers import position_transfers
from plantlytics.plans.workforce.attendance import attendance_reconciliation
from plantlytics.plans.workforce.overtime_reports import (
    overtime_net_hours,
    overtime_register,
)
from plantlytics.plans.workforce.payroll import payroll_roster
from plantlytics.sources.changes import fingerprint
from plantlytics.sources.folders import Folder
from plantlytics.sources.shared import SharedSource
from plantlytics.sources.tables import Location, Source, check_tables

RECORD_FILE = "_report.json"
FINDINGS_FOLDER = "_unreadable/findings"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A report's build function and input tables."""

    build: Callable[..., DataFrame]
    tables: Sequence[str]

    def parameters(
        self, as_of: datetime, overrides: Mapping[str, Any]
    ) -> dict[str, Any]:
        """Resolve parameters from overrides, then values derived from ``as_of``, then defaults."""
        run_values = {
            "as_of": as_of,
            "year": as_of.year,
            "period": ExpensePeriod.of_year(as_of.year),
            "start": date(as_of.year - 1, 1, 1),
            "end": date(as_of.year + 1, 1, 1),
            **overrides,
        }
        defaults = self.build.__kwdefaults__
        return {
            name: run_values.get(name, default) for name, default in defaults.items()
        }


_LEDGER_TABLES = ("accounting_moves", "code_lists")
_STAFF_TABLES = ("people", "code_lists")
_ORDER_TABLES = ("batches", "supply_demand_matches", "sales_orders")
_LABOR_TABLES = (*_STAFF_TABLES, "work_records", "batches", "goods")
_OVERTIME_TABLES = (
    *_STAFF_TABLES,
    *_ORDER_TABLES,
    "process_executions",
    "attendance_records",
)

REPORTS = {
    "attendance_reconciliation": Report(
        attendance_reconciliation,
        (*_STAFF_TABLES, "attendance_records", "work_records"),
    ),
    "cost_center_expenses": Report(
        cost_center_expenses, (*_LEDGER_TABLES, "accounting_documents")
    ),
    "budget_drawdown": Report(budget_drawdown, _LEDGER_TABLES),
    "overtime_register": Report(overtime_register, _OVERTIME_TABLES),
    "overtime_net_hours": Report(overtime_net_hours, _OVERTIME_TABLES),
    "payroll_roster": Report(payroll_roster, ("people",)),
    "labor_variance": Report(labor_variance, _LABOR_TABLES),
    "labor_variance_by_order": Report(
        labor_variance_by_order, (*_LABOR_TABLES, *_ORDER_TABLES)
    ),
    "position_transfers": Report(position_transfers, ("stock_moves",)),
}


def resolve_report_parameters(
    reports: Sequence[str], as_of: datetime, overrides: Mapping[str, Any]
) -> dict[str, dict[str, Any]]:
    """Resolve each report's parameters, rejecting unknown reports and unused overrides."""
    if unknown := set(reports) - set(REPORTS):
        raise ValueError(
            f"unknown reports {sorted(unknown)}; choose from {list(REPORTS)}"
        )
    parameters = {name: REPORTS[name].parameters(as_of, overrides) for name in reports}
    if unused := set(overrides).difference(*parameters.values()):
        raise ValueError(f"none of the reports has the parameters {sorted(unused)}")
    return parameters


def get_input_tables(reports: Sequence[str]) -> list[str]:
    """Return the sorted, distinct input table names for the given reports."""
    return sorted({table for name in reports for table in REPORTS[name].tables})


def for_each_report(
    spark: SparkSession, step: Callable[[str], DataFrame], reports: Collection[str]
) -> list[DataFrame]:
    """Run ``step`` for each report concurrently and return the results in input order.

    Reports with the most input tables start first. They run long chains of small jobs, which
    would underutilize the cluster if left as stragglers at the end.
    """
    order = sorted(reports, key=lambda name: len(REPORTS[name].tables), reverse=True)
    results = dict(
        zip(order, run_concurrently(spark, *(partial(step, name) for name in order)))
    )
    return [results[name] for name in reports]


def report_suite_run(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    as_of: datetime = AS_OF,
    reports: Sequence[str] = tuple(REPORTS),
    overrides: Mapping[str, Any] | None = None,
    republish: bool = False,
) -> DataFrame:
    """Publish the reports to ``<folder>/<report>/version=N`` and return their row counts.

    Inputs are validated before anything is written. A version becomes visible only once complete,
    including its manifest (inputs, parameters and row count) and any unparseable values. A report
    is skipped if its inputs and parameters match its latest version, unless ``republish`` is set.
    An interrupted run therefore resumes with the unfinished reports, and correcting a table
    produces new versions of the reports that depend on it.

    Years and periods are derived from ``as_of``. ``overrides`` sets other parameters, such as
    ``base_url``, for every report that accepts them.
    """
    parameters = resolve_report_parameters(reports, as_of, overrides or {})
    tables = get_input_tables(reports)
    check_tables(spark, source, tables)
    fingerprint_tasks = (partial(fingerprint, spark, source, table) for table in tables)
    fingerprints = dict(zip(tables, run_concurrently(spark, *fingerprint_tasks)))
    root = Folder.given_or_new(spark, folder, "reports")
    shared_source = SharedSource(spark, source)

    def publish_if_needed(name: str) -> DataFrame:
        run_config = {
            "report": name,
            "as_of": as_of.isoformat(),
            "source": None if isinstance(source, Mapping) else str(source),
            "tables": {table: fingerprints[table] for table in REPORTS[name].tables},
            "parameters": {
                k: str(v) for k, v in parameters[name].items() if not callable(v)
            },
        }
        report_dir = root / name
        manifest = (
            report_dir.latest_version().read_json(RECORD_FILE)
            if report_dir.versions()
            else {}
        )
        if republish or manifest.get("run") != run_config:
            manifest = _publish(
                shared_source, report_dir.next_version(), run_config, parameters[name]
            )
        return spark.range(1, numPartitions=1).select(
            F.lit(name).alias("report"),
            timestamp_literal(as_of).alias("as_of"),
            F.lit(manifest["row_count"]).cast("bigint").alias("row_count"),
        )

    return union_all(*for_each_report(spark, publish_if_needed, parameters))


def read_report(spark: SparkSession, folder: Location, name: str) -> DataFrame:
    """Read the latest published version of a report."""
    return spark.read.parquet((Folder(spark, folder) / name).latest_version().path)


def profile_reports(
    spark: SparkSession, folder: Location, reports: Sequence[str] = tuple(REPORTS)
) -> DataFrame:
    """Return row, null and distinct counts for each column of the latest published reports.

    A column that becomes all-null or constant can reveal a broken input before users notice.
    """
    return union_all(
        *(
            profile_columns(read_report(spark, folder, name)).selectExpr(
                f"'{name}' AS report", "*"
            )
            for name in reports
        )
    )


def read_findings(spark: SparkSession, folder: Location, name: str) -> DataFrame:
    """Read the manually entered values that the latest version of a report could not parse."""
    version_dir = (Folder(spark, folder) / name).latest_version()
    return spark.read.parquet((version_dir / FINDINGS_FOLDER).path)


def _publish(
    source: Source,
    version_dir: Folder,
    run_config: dict[str, Any],
    parameters: dict[str, Any],
) -> dict[str, Any]:
    spark = version_dir.spark
    with version_dir.publishing() as staging:
        if "on_unreadable" in parameters:
            handler = partial(_save_findings, staging, parameters["on_unreadable"])
            parameters = {**parameters, "on_unreadable": handler}
        report_df = REPORTS[run_config["report"]].build(spark, source, **parameters)
        report_df.write.mode("append").parquet(staging.path)
        row_count = (
            spark.read.schema(report_df.schema).parquet(f"{staging}/*.parquet").count()
        )
        manifest = {"run": run_config, "row_count": row_count}
        staging.write_json(RECORD_FILE, manifest)
    logger.info("published %s with %d rows", run_config["report"], row_count)
    return manifest


def _save_findings(report: Folder, then: FindingsHandler, findings: DataFrame) -> None:
    findings = checkpoint(findings)
    findings.write.parquet((report / FINDINGS_FOLDER).path)
    then(findings)
