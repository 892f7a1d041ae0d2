"""Test predicate pushdown, column pruning and shuffle counts for jobs that scan large tables."""

import re

import pytest

from plantlytics.jobs import JOBS
from tests.support import (
    get_physical_plan,
    get_sample_data_dir,
    create_session_with_settings,
)


@pytest.fixture(scope="module")
def plan(spark):
    session = create_session_with_settings(
        spark, {"spark.sql.maxMetadataStringLength": 2000}
    )
    return lambda job: get_physical_plan(
        JOBS[job](session, get_sample_data_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    ("job", "table", "pushed_filter", "unread_column"),
    [
        ("position_transfers", "stock_moves", "LessThan(moved_at,2027-01-01", None),
        ("position_stock", "stock_moves", "LessThanOrEqual(moved_at,", "batch_id"),
        (
            "budget_drawdown",
            "accounting_moves",
            "GreaterThanOrEqual(time,2026-01-01",
            "text",
        ),
        (
            "cost_center_expenses",
            "accounting_moves",
            "GreaterThan(debit_amount,",
            "credit_amount",
        ),
        (
            "labor_variance",
            "work_records",
            "GreaterThan(started_at,2026-11-15",
            "worker_minutes",
        ),
        ("labor_variance", "batches", "IsNotNull(id)", "used_batches"),
        ("attendance_reconciliation", "work_records", "EqualTo(kind,WORK)", "quantity"),
        ("attendance_reconciliation", "people", "IsNotNull(lastname)", "contracts"),
    ],
)
def test_scans_push_down_filters_and_prune_columns(
    plan, job, table, pushed_filter, unread_column
):
    scan = next(line for line in plan(job).splitlines() if f"/{table}.parquet" in line)
    filters, schema = re.search(r"PushedFilters: (.*)ReadSchema: (.*)", scan).groups()
    assert pushed_filter in filters
    assert unread_column is None or unread_column not in schema


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("converted_moves", 0),
        ("attendance_reconciliation", 1),
        ("daily_breaks", 1),
        ("stock_running_balance", 1),
        ("work_presence_check", 1),
        ("document_posting_check", 1),
    ],
)
def test_plan_has_no_unnecessary_shuffles(plan, job, shuffles):
    assert plan(job).count("Exchange hashpartitioning") == shuffles
