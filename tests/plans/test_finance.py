"""Hand-computed test cases for the finance jobs. Each account covers one scenario."""

import pytest

from plantlytics.plans.finance.budgets import budget_drawdown, monthly_budget_burn
from plantlytics.plans.finance.currency import converted_moves, rate_gaps
from plantlytics.plans.finance.dimensions import CenterSelection
from plantlytics.plans.finance.expenses import (
    ExpensePeriod,
    cost_center_expenses,
    expense_report_bridge,
)
from plantlytics.plans.quality.validation import attribute_validation
from tests.rows import decimals, entry, posting, rate, request
from tests.support import (
    serialize_json,
    parse_timestamp,
    collect_by_key,
    collect_sorted_rows,
    get_column_values,
)


def account(account_id, code, **budgets):
    return entry(account_id, "ACCOUNT", code, free_attributes=serialize_json(budgets))


class TestBudgets:
    @pytest.fixture(scope="class")
    @classmethod
    def source(cls, make_source):
        budgets = {
            11: 1000,
            12: "0",
            13: " ",
            14: " 100.004 ",
            15: "9,- approx",
            16: 500,
        }
        return make_source(
            code_lists=[
                entry(1, "COST_CENTER", "510"),
                *(
                    account(n, f"5{99 - n}", rozpocet_2026_510=budgets[n])
                    for n in budgets
                ),
                account(17, "648200", rozpocet_2025_510=40),
                rate(21, 25, "2026-01-10"),
                rate(22, 20, "2026-02-01", "2026-03-01"),
                rate(23, 0, "2026-06-01", "2026-06-02"),
            ],
            accounting_moves=[
                posting(11, 1200, time="2026-02-01"),
                posting(11, credit=200, time="2026-03-01"),
                posting(14, 100),
                posting(14, 0, time="2026-06-01"),
                posting(15, 100),
                posting(15, 50, time="2026-06-01"),
                posting(16, 600, time="2026-12-31 09:00"),
            ],
        )

    @pytest.fixture(scope="class")
    @classmethod
    def lines(cls, spark, source):
        return collect_by_key(budget_drawdown(spark, source), "account_id")

    @pytest.mark.parametrize(
        ("account_id", "figures", "status"),
        [
            pytest.param(
                11, (1000, 0, 100, 52, 0), "EXHAUSTED", id="credits reduce the spend"
            ),
            pytest.param(
                12, (0, 0, None, 0, 0), "EXHAUSTED", id="a zero budget without spend"
            ),
            pytest.param(
                14, (100, 0, 100, 4, 0), "WITHIN_BUDGET", id="status is not rounded"
            ),
            pytest.param(
                15, (150, None, None, None, 1), "NOT_SET", id="one amount lacks a rate"
            ),
            pytest.param(
                16, (600, -100, 120, 24, 0), "EXCEEDED", id="the last day counts"
            ),
        ],
    )
    def test_budget_line_metrics_and_status(self, lines, account_id, figures, status):
        columns = "spent remaining spent_percent spent_converted moves_without_rate"
        assert get_column_values(lines[account_id], columns) == decimals(*figures)
        assert lines[account_id].status == status

    def test_sorts_by_account_number_and_excludes_blank_budgets(self, lines):
        assert list(lines) == [16, 15, 14, 12, 11]

    def test_unnamed_cost_center_is_labeled_by_code(self, lines):
        assert lines[11].cost_center == "510  "

    def test_filters_by_year_and_reports_unparseable_budgets(self, spark, source):
        findings = []
        report = budget_drawdown(
            spark, source, year=2025, currency="USD", on_unreadable=findings.append
        )
        assert collect_sorted_rows(report, "account_id", "year", "category") == [
            (17, 2025, "SUBSIDIES")
        ]
        assert collect_sorted_rows(*findings, "row_id", "raw_value") == [
            (15, "9,- approx")
        ]

    def test_later_credit_does_not_clear_first_exceeded_flag(self, spark, source):
        exceeded_df = monthly_budget_burn(spark, source).filter("first_exceeded")
        assert [
            (row[0], row[1].month)
            for row in collect_sorted_rows(exceeded_df, "account_id", "month")
        ] == [
            (11, 2),
            (16, 12),
        ]

    def test_falls_back_to_older_rate_on_expiry_but_not_on_zero_rate(
        self, spark, source
    ):
        rates = dict(
            collect_sorted_rows(converted_moves(spark, source), "time", "rate")
        )
        assert [
            rates[parse_timestamp(f"2026-{month}-01")] for month in ("02", "03", "06")
        ] == [20, 25, None]

    def test_detects_exchange_rate_gaps(self, spark, source):
        assert collect_sorted_rows(rate_gaps(spark, source)) == [
            (parse_timestamp("2026-01-01"), parse_timestamp("2026-01-10"), 0, 0),
            (parse_timestamp("2026-06-01"), parse_timestamp("2026-06-02"), 1, 50),
        ]


class TestExpenses:
    @pytest.fixture(scope="class")
    @classmethod
    def source(cls, make_source):
        def make_expense(account_id, amount, document_id=1, **overrides):
            return posting(
                account_id, amount, accounting_document_id=document_id, **overrides
            )

        return make_source(
            code_lists=[
                entry(1, "COST_CENTER", "999", "999 - Kvalita"),
                entry(2, "COST_CENTER", "510"),
                entry(3, "COST_CENTER", "800", "Sklad"),
                account(11, "501100"),
                account(12, "521100"),
                entry(21, "DOCUMENT_TYPE", name="Faktura"),
                entry(22, "DOCUMENT_TYPE", name="INTERNÍ doklad"),
                entry(23, "DOCUMENT_TYPE"),
            ],
            accounting_documents=[
                {"id": n, "accounting_document_type_id": 20 + n, "deleted": False}
                for n in (1, 2, 3)
            ],
            accounting_moves=[
                make_expense(11, 1, time="2026-12-31"),
                make_expense(11, 2, time="2026-12-31 09:00"),
                make_expense(11, 3, cost_center_id=2),
                make_expense(11, 4, cost_center_id=3),
                make_expense(11, 5, document_id=2),
                make_expense(11, 6, document_id=3),
                make_expense(11, 7, document_id=None),
                make_expense(12, 8),
                make_expense(11, 9),
                make_expense(11, 9),
            ],
        )

    def test_lists_expenses_with_default_filters(self, spark, source):
        rows = cost_center_expenses(spark, source).collect()
        assert [row.net_amount for row in rows] == [9, 9, 1, 3]
        assert [row.cost_center for row in rows] == ["999  Kvalita"] * 3 + [None]
        assert {row.supplier for row in rows} == {"Unknown supplier"}

    def test_applies_custom_period_center_and_account_filters(self, spark, source):
        report = cost_center_expenses(
            spark,
            source,
            period=ExpensePeriod(
                parse_timestamp("00:00"), parse_timestamp("2027-01-01")
            ),
            centers=CenterSelection(name_words=["SKLAD", "kval"]),
            excluded_prefixes=(),
        )
        assert collect_sorted_rows(report, "net_amount") == [
            (1,),
            (2,),
            (4,),
            (8,),
            (9,),
            (9,),
        ]

    def test_bridge_reports_exclusion_reasons(self, spark, source):
        bridge_df = expense_report_bridge(spark, source).filter("center_id = 1")
        assert dict(collect_sorted_rows(bridge_df, "reason", "debit")) == {
            "LISTED": 19,
            "AFTER_CUTOFF": 2,
            "INTERNAL_OR_UNTYPED": 11,
            "NO_DOCUMENT": 7,
            "EXCLUDED_ACCOUNT": 8,
        }


def test_budget_status_uses_full_precision_and_overflow_is_reported(spark, make_source):
    raw_budgets = {
        2: "99.99999999999999",
        3: "100.00000000000001",
        4: "1000000000000000e-13",
        5: "1e30",
    }
    source = make_source(
        code_lists=[
            entry(1, "COST_CENTER", "510"),
            *(
                account(account_id, "501", rozpocet_2026_510=text)
                for account_id, text in raw_budgets.items()
            ),
        ],
        accounting_moves=[posting(account_id, 100) for account_id in raw_budgets],
    )
    findings = []
    report = budget_drawdown(spark, source, on_unreadable=findings.append)
    statuses = [
        status for _, status in collect_sorted_rows(report, "account_id", "status")
    ]
    assert statuses == ["EXCEEDED", "WITHIN_BUDGET", "EXHAUSTED", "NOT_SET"]
    assert collect_sorted_rows(findings[0], "raw_value") == [("1e30",)]
    exceeded_df = monthly_budget_burn(spark, source).filter("first_exceeded")
    assert collect_sorted_rows(exceeded_df, "account_id") == [(2,)]


def test_validation_deduplicates_keys_and_reports_nested_values_as_json(
    spark, make_source
):
    budgets_json = '{"_a":"x","_a":"y","_b":"x","_b":1,"_c":{"a":5}}'.replace(
        "_", "rozpocet_"
    )
    overtime_json = '{"overtime_from":"x","overtime_from":"y","overtime_to":"x","overtime_to":"2026-01-01"}'
    source = make_source(
        code_lists=[entry(2, "ACCOUNT", free_attributes=budgets_json)],
        process_executions=[request(1) | {"id": 1, "free_attributes": overtime_json}],
    )
    assert collect_sorted_rows(
        attribute_validation(spark, source), "attribute", "raw_value"
    ) == [
        ("overtime_from", "y"),
        ("rozpocet_a", "y"),
        ("rozpocet_c", '{"a":5}'),
    ]
