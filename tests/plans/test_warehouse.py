"""Warehouse report tests with manually calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from plantlytics.plans.warehouse.stock import stock_age, stock_running_balance
from plantlytics.plans.warehouse.transfers import position_flows, position_transfers
from tests.rows import move
from tests.support import collect_result, collect_sorted_rows

SPLIT_TRANSFER = [move(1, "A", -5), move(2, "B", -5), move(3, "C", 10)]


@pytest.fixture
def report(spark, make_source):
    def run_report(moves, **parameters):
        return collect_result(
            position_transfers(spark, make_source(stock_moves=moves), **parameters)
        ).rows

    return run_report


def test_counts_document_once_per_month_and_once_per_year(report):
    february_moves = [
        move(move_id, position, quantity, "2026-02-10", goods_id=2)
        for move_id, position, quantity in ((4, "A", -1), (5, "B", 1))
    ]
    assert report(february_moves + SPLIT_TRANSFER) == [
        (2026, "2026-01", 2, 1, 1),
        (2026, "2026-02", 1, 1, 1),
        (2026, "YEAR_TOTAL", 3, 1, 2),
    ]


def test_reversal_after_reporting_period_cancels_transfer(report):
    assert (
        report(
            [
                *SPLIT_TRANSFER,
                move(4, "C", -10, "2027-05-01", cancelled_stock_move_id=3),
            ]
        )
        == []
    )


def test_moves_in_different_stocks_do_not_balance(report):
    assert report([move(1, "A", -5, stock_id=1), move(2, "B", 5, stock_id=2)]) == []


def test_period_and_tolerance_are_configurable(report):
    moves = [move(1, "A", -5, "2020-05-01"), move(2, "B", 5.01, "2020-05-02")]
    period = {"start": date(2020, 1, 1), "end": date(2021, 1, 1)}
    assert report(moves, **period, tolerance=Decimal("0.01")) == []
    assert report(moves, **period, tolerance=Decimal("0.02"))[0] == (
        2020,
        "2020-05",
        1,
        1,
        1,
    )


def test_position_flows_include_reverse_flow_counts(spark, make_source):
    return_moves = [move(4, " C ", -1, document=2), move(5, "A", 1, document=2)]
    assert collect_sorted_rows(
        position_flows(spark, make_source(stock_moves=SPLIT_TRANSFER + return_moves))
    ) == [
        (None, "A", "C", 1, 1, 1),
        (None, "B", "C", 1, 1, 0),
        (None, "C", "A", 1, 1, 1),
    ]


def test_flags_position_balance_only_when_it_crosses_below_zero(spark, make_source):
    moves = [move(1, "A", 2), move(2, "B", 9), move(3, "A", -3), move(4, "A", -1)]
    balances_df = stock_running_balance(spark, make_source(stock_moves=moves))
    assert collect_sorted_rows(
        balances_df, "id", "goods_balance", "position_balance", "turns_negative"
    ) == [
        (1, 2, 2, False),
        (2, 11, 9, False),
        (3, 8, -1, True),
        (4, 7, -2, False),
    ]


def test_stock_issues_consume_receipts_in_fifo_order(spark, make_source):
    history = [
        ("2026-01-05", 10),
        ("2026-02-05", 10),
        ("2026-03-05", -14),
        ("2026-12-01", 3),
    ]
    moves = [
        move(move_id, "A", quantity, time, document_type=None)
        for move_id, (time, quantity) in enumerate(history, 4)
    ]
    stock_age_df = stock_age(spark, make_source(stock_moves=SPLIT_TRANSFER + moves))
    assert collect_sorted_rows(stock_age_df, "age_months", "on_hand") == [
        (0, 3),
        (10, 6),
    ]


@pytest.mark.parametrize(
    ("later", "expected"),
    [
        pytest.param([(10, None), (-10, 2)], [(11, 10)], id="a reversed receipt"),
        pytest.param([(-4, None), (4, 2)], [(11, 10)], id="a reversed issue"),
        pytest.param([(-10, 1), (10, 2)], [(11, 10)], id="a reversed reversal"),
        pytest.param([(3, None), (-3, 2), (-3, 2)], [(11, 7)], id="a second reversal"),
        pytest.param([(5, 404), (1, 3)], [(1, 6), (11, 10)], id="no original"),
    ],
)
def test_reversal_adjusts_month_of_original_move(spark, make_source, later, expected):
    moves = [move(1, "A", 10, document_type="RECEIPT")] + [
        move(
            move_id,
            "A",
            quantity,
            "2026-11-05",
            document_type=None,
            cancelled_stock_move_id=original_id,
        )
        for move_id, (quantity, original_id) in enumerate(later, 2)
    ]
    stock_age_df = stock_age(spark, make_source(stock_moves=moves))
    assert collect_sorted_rows(stock_age_df, "age_months", "on_hand") == expected
