"""Hand-computed test cases for the aggregation and audit jobs."""

from datetime import date

import pytest

from plantlytics.jobs import JOBS
from tests.rows import batch, entry, move, order, person, posting, punch, request, work
from tests.support import (
    serialize_json,
    parse_timestamp,
    assign_ids,
    collect_sorted_rows,
)

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, make_source):
    return lambda job, **tables: collect_sorted_rows(
        JOBS[job](spark, make_source(**tables))
    )


def document(number, **more):
    return {"id": number, "deleted": False, **more}


def test_overtime_is_allocated_across_batch_orders(run):
    rows = run(
        "overtime_by_order",
        process_executions=assign_ids(
            [
                request(1, batch_number="D1"),
                request(2, batch_number="D2"),
                request(3),
                request(4),
            ]
        ),
        attendance_records=assign_ids(
            punch(n, "LEAVE", f"{18 - n}:00") for n in (1, 2, 3)
        ),
        batches=[
            batch(1, consuming_sales_order_ids=[7, 8]),
            batch(2, sales_order_item_id=700),
        ],
        sales_orders=[order(7), order(8)],
    )
    assert rows == [(None, 1, 1, 1.0), (7, 2, 2, 3.5), (8, 1, 1, 1.5)]


def test_overtime_running_total_resets_each_year(run):
    days = ["2025-12-01", "2026-01-05", "2026-03-02", "2026-03-09"]
    rows = run(
        "overtime_year_to_date",
        process_executions=assign_ids(
            request(1, f"{day} 14:00", f"{day} 18:00") for day in days
        ),
        attendance_records=assign_ids(
            punch(1, "LEAVE", f"{day} 16:00") for day in days[:3]
        ),
    )
    assert [row[1:] for row in rows] == [
        (date(2025, 12, 1), 1, 0, 2, 2),
        (JANUARY, 1, 0, 2, 2),
        (MARCH, 2, 1, 2, 4),
    ]


def test_payroll_includes_contracts_active_on_first_day_of_month(run):
    positions = [
        {"wage": 100, "wage_variable_component1": 20},
        {"wage_variable_component1": 999},
    ]
    contract = {
        "valid_from": date(2026, 1, 2),
        "valid_to": MARCH,
        "job_positions": positions,
    }
    rows = run(
        "payroll_against_ledger",
        people=[person(1, cost_center_id=1, contracts=[contract | {"deleted": False}])],
        code_lists=[entry(2, "ACCOUNT", "521"), entry(3, "ACCOUNT", "501")],
        accounting_moves=[posting(2, 150), posting(2, credit=10), posting(3, 999)],
    )
    assert rows == [(1, FEBRUARY, 1, 120, 0, -120), (1, MARCH, 1, 120, 140, 20)]


def test_supplier_share_denominator_includes_suppliers_outside_top_ten(run):
    amounts = [40, *[6] * 10]
    rows = run(
        "top_suppliers",
        code_lists=[
            entry(1, "COST_CENTER", "510", "IT"),
            entry(2, "ACCOUNT", "501"),
            entry(3, "DOCUMENT_TYPE", name="invoice"),
        ],
        accounting_documents=[
            document(n, address_name=f"S{n:02d}", accounting_document_type_id=3)
            for n in range(11)
        ],
        accounting_moves=[
            posting(2, a, accounting_document_id=n) for n, a in enumerate(amounts)
        ],
    )
    expected = [
        (f"S{n:02d}", n + 1, 1, amounts[n], amounts[n] / 100) for n in range(10)
    ]
    assert [row[1:] for row in rows] == expected


def test_balance_carries_forward_across_empty_months_and_years(run):
    rows = run(
        "trial_balance",
        code_lists=[entry(2, "ACCOUNT", "501")],
        accounting_moves=[
            posting(2, 10, time="2025-12-31 23:59"),
            *[posting(2, 1, 4)] * 2,
            posting(2, 999, deleted=None),
            posting(None, credit=5),
        ],
    )
    assert rows == [
        (None, MARCH, None, 0, 0, 5, -5),
        (2, date(2025, 12, 1), "501", 0, 10, 0, 10),
        (2, MARCH, "501", 10, 2, 8, 4),
    ]


def test_posting_check_reports_first_violation_per_document(run):
    amounts = {1: (5, 5), 2: (5, 4), 3: (5, None), 9: (1, 1)}
    rows = run(
        "document_posting_check",
        accounting_documents=[
            *map(document, (1, 2, 4)),
            *(document(n, deleted=None) for n in (3, 5)),
        ],
        accounting_moves=[
            posting(2, *a, accounting_document_id=n) for n, a in amounts.items()
        ],
    )
    assert rows == [
        (2, "UNBALANCED", 1, 5, 4),
        (3, "DELETED_DOCUMENT", 1, 5, 0),
        (4, "NO_POSTINGS", 0, 0, 0),
        (9, "UNKNOWN_DOCUMENT", 1, 1, 1),
    ]


def test_detects_duplicate_invoices_per_partner_ignoring_case(run):
    rows = run(
        "duplicate_invoices",
        code_lists=[entry(2, "ACCOUNT", "501"), entry(3, "ACCOUNT", "321")],
        accounting_documents=[
            document(1, company_id=7, received_document_number="f1", deleted=True),
            document(2, company_id=7, received_document_number="F1"),
            document(3, company_id=7, address_id=8, received_document_number=" f1 "),
            document(4, address_id=7, received_document_number="f1"),
        ],
        accounting_moves=[
            posting(account, 30, 5, accounting_document_id=3) for account in (2, 3)
        ],
    )
    assert rows == [(3, 2, "f1", 25)]


def test_work_record_is_attributed_to_at_most_one_order(run):
    rows = run(
        "order_labor_totals",
        sales_orders=[order(7, PLAN_NO="P", MACHINE_NO="M7")],
        goods=[{"id": 5, "free_attributes": serialize_json(PLAN=["P"])}],
        batches=[batch(1, sales_order_item_id=700), batch(2, goods_id=5), batch(3)],
        work_records=assign_ids(
            work(1, "08:00", *minutes, batch_id=batch_id)
            for batch_id, *minutes in [(1, 10, 8), (1, 5, None), (2, 20, 30), (3, 1, 2)]
        ),
    )
    assert rows == [
        (None, None, None, 1, 1, 1, 2, -1, 0),
        (7, None, "M7", 3, 2, 35, 38, -8, 20),
    ]


def test_four_week_rolling_window_includes_weeks_without_work(run):
    minutes_by_day = {
        "2026-03-08": (10, 5),
        "2026-03-23": (30, 25),
        "2026-03-30": (10, 25),
    }
    records = [work(1, day, *minutes) for day, minutes in minutes_by_day.items()] + [
        work(1, "08:00", 0, 9)
    ]
    rows = run("workplace_efficiency", work_records=assign_ids(records))
    assert [(row[0], row[1].day, row[-1]) for row in rows] == [
        ("Other", 2, 0.5),
        ("Other", 23, 0.75),
        ("Other", 30, 1.25),
    ]


def test_queue_time_starts_at_latest_finish_of_previous_stage(run):
    stage_intervals = [
        (9, "06:00", "07:00"),
        (9, "08:00", "09:00"),
        (5, "09:30", "11:00"),
    ]
    stage_intervals += [(6, "10:00", None), (7, "12:00", "13:00")]
    records = [
        work(
            1,
            start,
            batch_id=1,
            stage_id=stage_id,
            finished_at=end and parse_timestamp(end),
        )
        for stage_id, start, end in stage_intervals
    ]
    rows = run("stage_queue_times", work_records=assign_ids(records))
    assert [(*row[1:3], *row[-2:]) for row in rows] == [
        (5, 2, 9, 1800),
        (6, 3, 5, 0),
        (7, 4, 6, None),
        (9, 1, None, None),
    ]


def diamond():
    """Build a cyclic genealogy: purchased batches 1 and 2 feed 3 and 4, which feed 5; 5 feeds 3."""

    def make_serial_numbers(*numbers):
        return {"serial_numbers": [{"serial_number": number} for number in numbers]}

    return [
        batch(
            1,
            production_batch=False,
            **make_serial_numbers("A", "own"),
            consuming_sales_order_ids=[7, 8],
        ),
        batch(2, production_batch=False),
        batch(3, [1, 2, 5], **make_serial_numbers(" A ", "")),
        batch(
            4, [1, 2], **make_serial_numbers("a"), consuming_sales_order_ids=[7, 404]
        ),
        batch(5, [3, 4], sales_order_item_id=700),
    ]


def test_labor_rollup_counts_each_batch_once_across_multiple_paths(run):
    records = assign_ids(
        work(1, "08:00", 10 ** (n - 1), batch_id=n) for n in (1, 2, 3, 5)
    )
    assert run("batch_rolled_up_labor", batches=diamond(), work_records=records) == [
        (1, 1, 1, 1),
        (2, 10, 1, 10),
        (3, 100, 5, 10_111),
        (4, 0, 3, 11),
        (5, 10_000, 5, 10_111),
    ]


def test_recall_trace_counts_distinct_serial_numbers_and_orders(run):
    rows = run(
        "material_recall_trace", batches=diamond(), sales_orders=[order(7), order(8)]
    )
    assert rows == [(1, 4, 2, 3, 2), (2, 4, 2, 2, 1)]


def test_reversal_audit_assigns_first_matching_status(run):
    reversals = [(3, 1, -5), (4, 1, -5), (5, 3, 5), (6, 2, -1), (7, 404, 1)]
    moves = [move(1, "A", 5, "2025-01-10"), move(2, "A", 2)]
    moves += [
        move(n, "A", quantity, cancelled_stock_move_id=original_id)
        for n, original_id, quantity in reversals
    ]
    assert run("reversal_audit", stock_moves=moves) == [
        (3, 1, "OK", 0, True),
        (4, 1, "REPEATED", 0, True),
        (5, 3, "CHAINED", 0, False),
        (6, 2, "QUANTITY_MISMATCH", 1, False),
        (7, 404, "ORPHAN", None, None),
    ]


def test_reference_to_wrong_code_list_kind_counts_as_dangling(run):
    rows = run(
        "reference_audit",
        code_lists=[entry(1, "COST_CENTER"), entry(2, "ACCOUNT")],
        accounting_moves=[posting(account) for account in (2, 1, 1, 404, None)],
    )
    counts = {row[0]: row[1:] for row in rows}
    assert len(counts) == 12 and counts["batches.goods_id"] == (0, 0, 0, 0)
    assert counts["accounting_moves.account_id"] == (5, 1, 3, 2)
    assert counts["accounting_moves.cost_center_id"] == (5, 0, 0, 0)
