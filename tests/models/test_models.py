import json
import random
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantlytics.models.evaluation import EVALUATION_FILE
from plantlytics.models.expense_accounts import expense_account_suggestion
from plantlytics.models.order_ranking import order_attribution_model
from plantlytics.models.shift_starts import (
    find_optimal_cluster_starts,
    shift_start_clusters,
)
from plantlytics.models.spend_forecast import year_end_spend_forecast
from plantlytics.models.work_time import work_minutes_prediction
from plantlytics.sources.tables import read_table
from plantlytics.specifications import build_specification_query
from tests.rows import batch, entry, order, posting, punch, work
from tests.support import (
    serialize_json,
    parse_timestamp,
    collect_by_key,
    assign_ids,
    collect_sorted_rows,
    run_duckdb_query,
    get_sample_data_dir,
)


def read_evaluation(folder):
    return json.loads((folder / "version=000001" / EVALUATION_FILE).read_text())


class TestWorkMinutes:
    def test_outperforms_standard_time_on_holdout_set(self, spark, tmp_path):
        predictions_df = work_minutes_prediction(
            spark, get_sample_data_dir("sf0.01"), folder=tmp_path
        )
        _, actual, standard, predicted = np.array(
            collect_sorted_rows(predictions_df.dropna()), dtype=float
        ).T
        model_mae = abs(predicted - actual).mean()
        baseline_mae = abs(standard - actual).mean()
        assert model_mae < 0.5 * baseline_mae
        assert read_evaluation(tmp_path) == pytest.approx(
            {
                "records": len(actual),
                "model_error": model_mae,
                "standard_error": baseline_mae,
            }
        )

    def test_regression_is_robust_to_duration_outlier(self, spark, make_source):
        train_rows = [
            work(1, "08:00", 10 + 2 * n, None, n, stage_id=1) for n in range(1, 60)
        ]
        holdout_rows = [
            work(1, "2026-11-01", 1, None, 20, stage_id=stage_id)
            for stage_id in (1, 2, None)
        ]
        records = assign_ids(
            [*train_rows, work(1, "08:00", 90_000, None, 1, stage_id=1), *holdout_rows]
        )
        predictions_df = work_minutes_prediction(
            spark, make_source(work_records=records)
        )
        assert [
            row.predicted_minutes for row in predictions_df.collect()
        ] == pytest.approx([50] * 3, abs=2)

    def test_holdout_labels_do_not_leak_into_predictions(self, spark, odd_source):
        records_df = read_table(spark, odd_source, "work_records")
        factor = F.when(F.col("started_at") >= "2026-10-01", 3).otherwise(1)
        perturbed_df = records_df.withColumn(
            "worker_minutes", F.col("worker_minutes") * factor
        )
        original_predictions, perturbed_predictions = (
            collect_sorted_rows(
                work_minutes_prediction(spark, {"work_records": df}),
                "record_id",
                "predicted_minutes",
            )
            for df in (records_df, perturbed_df)
        )
        assert original_predictions == perturbed_predictions
        assert original_predictions and all(
            0 <= minutes < np.inf for _, minutes in original_predictions
        )

    @pytest.mark.parametrize(
        ("past", "expected"), [([], [0, 0, 30]), ([work(1, "08:00", 7)], [7] * 3)]
    )
    def test_handles_minimal_or_empty_training_data(
        self, spark, make_source, past, expected
    ):
        holdout_rows = [
            work(1, "2026-11-01", 1, standard, 5) for standard in (None, -1, 30)
        ]
        predictions_df = work_minutes_prediction(
            spark, make_source(work_records=assign_ids(past + holdout_rows))
        )
        assert collect_sorted_rows(predictions_df, "predicted_minutes") == [
            (minutes,) for minutes in expected
        ]


class TestAccountSuggestions:
    @pytest.fixture
    def suggestions(self, spark, make_source):
        def get_suggestions(past, later):
            postings = [
                posting(account, 1, time=time, text=serialize_json({"2": text}))
                for time, rows in (("2026-01-01", past), ("2026-07-01", later))
                for account, text in rows
            ]
            accounts = [
                entry(group, "ACCOUNT", f"{group}100") for group in (501, 512, 548, 601)
            ]
            source = make_source(code_lists=accounts, accounting_moves=postings)
            return collect_by_key(expense_account_suggestion(spark, source), "detail")

        return get_suggestions

    def test_classifies_most_holdout_postings_correctly(self, spark, tmp_path):
        rows = expense_account_suggestion(
            spark, get_sample_data_dir("sf0.01"), folder=tmp_path
        ).collect()
        accuracy = np.mean([row.suggested_group == row.booked_group for row in rows])
        assert accuracy > 0.8
        assert read_evaluation(tmp_path)["agreeing_share"] == pytest.approx(accuracy)

    def test_suggestions_depend_only_on_normalized_tokens(self, suggestions):
        rows_by_detail = suggestions(
            past=[(501, "šrouby M8"), (501, "plech"), (512, "hotel Straße")],
            later=[
                (548, " STRASSE "),
                (512, "straße"),
                (512, "ŠROUBY"),
                (501, "?"),
                (501, ""),
                (601, "x"),
            ],
        )
        assert {
            text: (row.suggested_group, row.differs)
            for text, row in rows_by_detail.items()
        } == {
            " STRASSE ": ("512", True),
            "straße": ("512", False),
            "ŠROUBY": ("501", True),
            "?": ("501", False),
        }

    @pytest.mark.parametrize(("past", "group"), [([], None), ([(501, "7")], "501")])
    def test_handles_minimal_or_empty_training_data(self, suggestions, past, group):
        assert suggestions(past, [(512, "hotel")])["hotel"][-2:] == (group, True)


class TestShiftStarts:
    @pytest.mark.parametrize("seed", range(20))
    def test_clustering_matches_brute_force_optimum(self, seed):
        rng = random.Random(seed)
        values = np.array(sorted(rng.sample(range(1440), 9)), dtype=float)
        weights = np.array([rng.choice([1, 3, 10**6]) for _ in values], dtype=float)

        def compute_weighted_sse(cluster_starts):
            labels = np.searchsorted(cluster_starts, values, side="right")
            centroids = {
                label: np.average(values, weights=weights * (labels == label))
                for label in set(labels)
            }
            return sum(weights * (values - [centroids[label] for label in labels]) ** 2)

        min_sse = min(
            compute_weighted_sse([values[0], *splits])
            for splits in combinations(values[1:], 3)
        )
        assert compute_weighted_sse(
            find_optimal_cluster_starts(values, weights, 4)
        ) == pytest.approx(min_sse)

    @pytest.mark.parametrize(
        ("times", "expected"),
        [
            ([], []),
            (["06:00:59", "06:00"], [(1, 360, 360, 2, 360)]),
            (
                ["00:00", "05:58", "06:02", "23:59"],
                [(1, 0, 0, 1, 0), (2, 358, 362, 2, 360), (3, 1439, 1439, 1, 1439)],
            ),
        ],
    )
    def test_clusters_valid_arrivals_by_time_of_day(
        self, spark, make_source, times, expected
    ):
        excluded_punches = [
            punch(1, "LEAVE", "12:00"),
            punch(1, "ARRIVE", "12:00", is_break=True),
            punch(1, "ARRIVE", "12:00", ip_address=None),
            punch(1, "ARRIVE", "12:00") | {"time": None},
        ]
        punches = assign_ids(
            [*excluded_punches, *(punch(None, "ARRIVE", time) for time in times)]
        )
        source = make_source(attendance_records=punches)
        assert (
            collect_sorted_rows(shift_start_clusters(spark, source, clusters=3))
            == expected
        )


class TestSpendForecast:
    def test_extrapolates_constant_spend_and_ignores_future_postings(
        self, spark, make_source
    ):
        days = [
            str(parse_timestamp("2025-01-01") + timedelta(days=n)) for n in range(546)
        ]
        budgets = {2: 5000, 3: 3700, 4: 3000, 5: 1000, 6: None, 7: 10}
        source = make_source(
            code_lists=[
                entry(1, "COST_CENTER", "510"),
                *(
                    entry(
                        account_id,
                        "ACCOUNT",
                        "501",
                        free_attributes=serialize_json(rozpocet_2026_510=budget),
                    )
                    for account_id, budget in budgets.items()
                ),
            ],
            accounting_moves=[
                *(
                    posting(account_id, 10, time=day)
                    for account_id in range(2, 7)
                    for day in days
                ),
                posting(2, 10**6, time="2026-08-01"),
                posting(2, 10**6, deleted=None),
                posting(2, 10**6) | {"time": None},
            ],
        )
        forecasts = collect_by_key(
            year_end_spend_forecast(spark, source, as_of=parse_timestamp("2026-07-01")),
            "account_id",
        )
        assert float(forecasts[2].forecast) == pytest.approx(3650, rel=0.01)
        assert forecasts[7].forecast_high == 0
        assert [forecasts[account_id].outlook for account_id in budgets] == [
            "ON_TRACK",
            "AT_RISK",
            "LIKELY_TO_EXCEED",
            "EXCEEDED",
            "NOT_SET",
            "ON_TRACK",
        ]

    def test_forecasts_each_budget_line_independently(self, spark, make_source):
        budget = serialize_json(rozpocet_2026_510=15_000)
        accounts = [
            entry(account_id, "ACCOUNT", "501", free_attributes=budget)
            for account_id in (2, 3)
        ]
        recent_postings = [
            posting(2, 100, time=f"2026-06-{day:02d}") for day in range(1, 31)
        ]

        def get_forecasts(*extra_postings, **options):
            source = make_source(
                code_lists=[entry(1, "COST_CENTER", "510"), *accounts],
                accounting_moves=[*recent_postings, *extra_postings],
            )
            forecast_df = year_end_spend_forecast(
                spark, source, as_of=parse_timestamp("2026-07-01"), **options
            )
            return collect_by_key(forecast_df, "account_id")

        baseline = get_forecasts()[2]
        assert float(baseline.forecast) == pytest.approx(
            3000 + 184 * 3000 / 31, rel=0.01
        )
        assert baseline.outlook == "LIKELY_TO_EXCEED"
        assert get_forecasts(posting(3, 1, time="2024-08-01"))[2] == baseline

        # A three-year-old posting is still included; only half-life decay reduces its weight.
        old_postings = [
            posting(3, 6000, time="2023-07-02"),
            posting(3, 0, time="2026-01-01"),
        ]
        assert get_forecasts(*old_postings, half_life_days=1e9)[3].forecast > 500

    def test_october_backtest_approximates_year_end_actuals(self, spark):
        source = get_sample_data_dir("sf0.1")
        full_year_query = build_specification_query("budget_drawdown")
        query = f"SELECT center_id, account_id, spent::DOUBLE FROM ({full_year_query})"
        actuals_by_key = {
            row[:2]: row[2] for row in run_duckdb_query(source, query).rows
        }
        rows = year_end_spend_forecast(
            spark, source, as_of=parse_timestamp("2026-10-01")
        ).collect()
        actual = np.array(
            [actuals_by_key[row.center_id, row.account_id] for row in rows]
        )
        ytd_spend, forecast, lower_bound, upper_bound = np.array(
            [row[3:7] for row in rows], dtype=float
        ).T

        assert forecast.sum() == pytest.approx(actual.sum(), rel=0.15)
        assert ((forecast - actual) ** 2).mean() < (
            (ytd_spend * 365 / 273 - actual) ** 2
        ).mean()
        assert ((lower_bound <= actual) & (actual <= upper_bound)).mean() > 0.65

    def test_empty_source_returns_no_forecasts(self, spark, empty_source):
        assert year_end_spend_forecast(spark, empty_source).collect() == []


class TestOrderRanking:
    def test_outperforms_rule_based_baseline_on_holdout_set(self, spark, tmp_path):
        order_attribution_model(spark, get_sample_data_dir("sf0.01"), folder=tmp_path)
        metrics = read_evaluation(tmp_path)
        assert metrics["batches"] > 100
        assert metrics["model_accuracy"] > max(0.6, 2 * metrics["estimate_accuracy"])

    def test_falls_back_to_feature_count_without_traced_batches(
        self, spark, make_source
    ):
        source = make_source(
            batches=[batch(1, created_at=parse_timestamp("2026-02-01")), batch(2)],
            sales_orders=[
                order(7, "2026-01-01"),
                order(8, "2026-03-01"),
                order(9, "2026-04-01"),
            ],
        )
        assert collect_sorted_rows(order_attribution_model(spark, source)) == [
            (1, 7, 2, None, ("order_before",)),
            (1, 8, 1, None, ("order_after",)),
            (2, None, None, None, ()),
        ]

    def test_ranks_existing_orders_for_untraced_batches(self, spark, odd_source):
        rows = (
            order_attribution_model(spark, odd_source).orderBy("order_rank").collect()
        )
        traced_query = (
            f"SELECT batch_id FROM ({build_specification_query('order_candidates')})"
        )
        untraced_query = (
            f"SELECT id, created_at FROM batches WHERE id NOT IN ({traced_query})"
        )
        created_at_by_batch = dict(run_duckdb_query(odd_source, untraced_query).rows)
        assert {row.batch_id for row in rows} == set(created_at_by_batch)
        assert not any(
            created_at_by_batch[row.batch_id] for row in rows if not row.clues
        )
        rows = [row for row in rows if row.clues]
        assert {(row.sales_order_id,) for row in rows} <= set(
            run_duckdb_query(odd_source, "SELECT id FROM sales_orders").rows
        )
        for batch_id in created_at_by_batch:
            ranked_rows = [row for row in rows if row.batch_id == batch_id]
            assert [row.order_rank for row in ranked_rows] == list(
                range(1, len(ranked_rows) + 1)
            )
            assert ranked_rows == sorted(ranked_rows, key=lambda row: -row.probability)
