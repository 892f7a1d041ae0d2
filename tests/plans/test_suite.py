import json
from dataclasses import replace
from functools import wraps
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plantlytics.plans import suite
from plantlytics.plans.suite import REPORTS, read_report, report_suite_run
from plantlytics.plans.workforce import overtime_reports
from plantlytics.sources.schemas import SCHEMAS
from plantlytics.sources.tables import InputError, read_table
from plantlytics.specifications import build_specification_query
from tests.rows import move, person
from tests.support import (
    assert_results_equal,
    parse_timestamp,
    collect_result,
    collect_sorted_rows,
    run_duckdb_query,
    write_parquet_file,
)

FAST_REPORTS = ["payroll_roster", "position_transfers"]


def list_published_versions(output_dir):
    return sorted(
        str(path.relative_to(output_dir)) for path in output_dir.glob("*/version=*")
    )


def test_failed_run_publishes_no_partial_report_and_can_resume(
    spark, odd_source, tmp_path, monkeypatch
):
    report = REPORTS["position_transfers"]

    @wraps(report.build)
    def build_failing_report(*args, **kwargs):
        df = report.build(*args, **kwargs)
        return df.withColumn(
            "items",
            F.when(F.col("year") == 2026, F.raise_error("stopped")).otherwise(1),
        )

    build_failing_report.__kwdefaults__ = report.build.__kwdefaults__
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setitem(
            REPORTS, "position_transfers", replace(report, build=build_failing_report)
        )
        report_suite_run(spark, odd_source, folder=tmp_path, reports=FAST_REPORTS)
    assert list_published_versions(tmp_path) == ["payroll_roster/version=000001"]

    runs = [
        collect_sorted_rows(
            report_suite_run(spark, odd_source, folder=tmp_path, reports=FAST_REPORTS)
        )
        for _ in "12"
    ]
    assert runs[0] == runs[1]
    assert list_published_versions(tmp_path) == [
        f"{name}/version=000001" for name in FAST_REPORTS
    ]
    for name, _, row_count in runs[0]:
        expected = run_duckdb_query(odd_source, build_specification_query(name))
        assert_results_equal(
            collect_result(read_report(spark, tmp_path, name)), expected
        )
        assert row_count == len(expected.rows)


def test_changed_as_of_publishes_new_version_with_matching_period(
    spark, make_source, tmp_path
):
    source = make_source(
        stock_moves=[
            move(year * quantity, position, quantity, f"{year}-01-10", document=year)
            for year in (2024, 2025, 2026)
            for position, quantity in (("A", -1), ("B", 1))
        ]
    )
    for as_of in (parse_timestamp("2026-05-01"), parse_timestamp("2025-05-01")):
        report_suite_run(
            spark, source, folder=tmp_path, as_of=as_of, reports=FAST_REPORTS[1:]
        )
    metadata_path = (
        tmp_path / "position_transfers" / "version=000002" / suite.RECORD_FILE
    )
    assert (
        json.loads(metadata_path.read_text())["run"]["parameters"]["end"]
        == "2026-01-01"
    )
    latest_df = read_report(spark, tmp_path, "position_transfers")
    assert {row.year for row in latest_df.collect()} == {2024, 2025}


def test_unparseable_values_are_published_with_report(spark, odd_source, tmp_path):
    report_suite_run(spark, odd_source, folder=tmp_path, reports=["budget_drawdown"])
    assert suite.read_findings(spark, tmp_path, "budget_drawdown").count() > 0


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda people: people.drop("lastname"), "people.lastname is missing"),
        (
            lambda people: people.withColumn("id", F.lit("1")),
            "people.id is string, not bigint",
        ),
        (
            lambda people: people.withColumn("contracts", F.array(F.struct("id"))),
            "people.contracts.valid_from is missing",
        ),
    ],
)
def test_rejects_invalid_input_schema_before_writing(
    spark, odd_source, tmp_path, damage, complaint
):
    tables = {name: read_table(spark, odd_source, name) for name in SCHEMAS}
    with pytest.raises(InputError, match=complaint):
        report_suite_run(
            spark, tables | {"people": damage(tables["people"])}, folder=tmp_path
        )
    assert not list(tmp_path.iterdir())


def test_rejects_missing_tables_and_unknown_reports_or_overrides(spark, tmp_path):
    with pytest.raises(InputError, match="people is missing"):
        report_suite_run(spark, tmp_path, reports=["payroll_roster"])
    with pytest.raises(ValueError, match="payrol'"):
        report_suite_run(spark, tmp_path, reports=["payrol"])
    with pytest.raises(ValueError, match="currency"):
        report_suite_run(
            spark, tmp_path, reports=FAST_REPORTS, overrides={"currency": "USD"}
        )


@pytest.mark.parametrize("as_mapping", [False, True])
def test_changed_input_republishes_dependent_reports(
    spark, make_source, tmp_path, as_mapping
):
    source_dir = make_source()
    contracts = [{"deleted": False, "job_positions": [{"id": 1}]}]

    def run_and_count_roster_rows(**options):
        tables = {name: read_table(spark, source_dir, name) for name in SCHEMAS}
        source = tables if as_mapping else source_dir
        summary_df = report_suite_run(
            spark, source, folder=tmp_path, reports=FAST_REPORTS, **options
        )
        return summary_df.filter("report = 'payroll_roster'").first().row_count

    for count in (1, 3):
        people = [person(person_id, contracts=contracts) for person_id in range(count)]
        write_parquet_file(Path(source_dir, "people.parquet"), "people", people)
        assert run_and_count_roster_rows() == run_and_count_roster_rows() == count
    assert [name[-1] for name in list_published_versions(tmp_path)] == ["1", "2", "1"]
    assert (
        run_and_count_roster_rows(republish=True) == 3
        and len(list_published_versions(tmp_path)) == 5
    )


def test_overtime_reports_share_one_supply_trace(
    spark, odd_source, tmp_path, monkeypatch
):
    traces = []
    trace_cls = overtime_reports.SupplyTrace

    def record_trace(*args):
        traces.append(trace := trace_cls(*args))
        return trace

    monkeypatch.setattr(overtime_reports, "SupplyTrace", record_trace)
    reports = ["overtime_register", "payroll_roster", "overtime_net_hours"]
    summary_df = report_suite_run(spark, odd_source, folder=tmp_path, reports=reports)
    assert len(traces) == 1 and [row.report for row in summary_df.collect()] == reports
    for name in reports[::2]:
        expected = run_duckdb_query(odd_source, build_specification_query(name))
        assert_results_equal(
            collect_result(read_report(spark, tmp_path, name)), expected
        )
        assert suite.read_findings(spark, tmp_path, name).count() > 0
