"""Every job that has a SQL specification returns exactly what the SQL does."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from plantlytics.jobs import JOBS
from plantlytics.specifications import build_specification_query, list_specifications
from tests.support import (
    assert_results_equal,
    get_physical_plan,
    collect_result,
    run_duckdb_query,
    get_sample_data_dir,
)

# A stream's final result is specified under the name of what it computes.
SPECIFICATION_BY_JOB = {
    name: name for name in JOBS if name in list_specifications()
} | {
    "stream_punch_bounds": "daily_punch_bounds",
    "stream_current_presence": "current_presence",
    "stream_break_pairs": "break_pairs",
    "stream_overtime_departures": "actual_overtime",
    "stream_budget_spend": "budget_spend",
    "stream_balanced_transfers": "balanced_transfers",
    "stream_labor_windows": "labor_windows",
}
SCENARIOS = ("sample", "odd_under_pressure", "empty")


def validate_plan(rows):
    """No plan may pair every row with every other, or leave the JVM."""
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas", get_physical_plan(rows)
    )
    return rows


@pytest.fixture(scope="module")
def runs(request, spark, pressed, odd_source, empty_source):
    """Starts the selected comparisons together, since one small job leaves most cores idle."""
    inputs = {
        "sample": (spark, get_sample_data_dir("sf0.01")),
        "odd_under_pressure": (pressed, odd_source),
        "empty": (spark, empty_source),
    }

    def run(job, scenario):
        session, source = inputs[scenario]
        expected = run_duckdb_query(
            source, build_specification_query(SPECIFICATION_BY_JOB[job])
        )
        return collect_result(validate_plan(JOBS[job](session, source))), expected

    selected = [
        (item.callspec.params["job"], item.callspec.params["scenario"])
        for item in request.session.items
        if item.originalname == test_job_matches_its_specification.__name__
    ]
    pool = ThreadPoolExecutor(6)
    checkpoint = DataFrame.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "checkpoint", lambda rows: checkpoint(validate_plan(rows))
        )
        yield {case: pool.submit(run, *case) for case in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SPECIFICATION_BY_JOB)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_job_matches_its_specification(runs, job, scenario):
    actual, expected = runs[job, scenario].result()
    assert expected.rows or scenario == "empty", "the comparison would prove nothing"
    assert_results_equal(actual, expected)


@pytest.mark.parametrize(
    ("job", "column", "outcomes"),
    [
        ("attendance_reconciliation", "status", 2),
        ("imputed_departures", "departure_source", 2),
        ("work_presence_check", "presence", 4),
        ("overtime_net_hours", "status", 4),
        ("budget_drawdown", "status", 4),
        ("budget_drawdown", "category", 3),
        ("expense_report_bridge", "reason", 7),
        ("document_posting_check", "problem", 4),
        ("linked_orders", "link_source", 2),
        ("best_order", "priority", 6),
        ("stage_time_comparison", "coverage", 3),
        ("transfer_groups", "verdict", 5),
        ("reversal_audit", "status", 5),
        ("attribute_validation", "expected", 3),
    ],
)
def test_odd_plant_reaches_every_outcome(odd_source, job, column, outcomes):
    found = run_duckdb_query(
        odd_source, f"SELECT DISTINCT {column} FROM ({build_specification_query(job)})"
    )
    assert len(found.rows) == outcomes, found.rows
