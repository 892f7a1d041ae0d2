"""Test that approximate jobs stay within their error bounds on inputs that fill their sketches."""

import math
import random
from collections import Counter, defaultdict

import pytest

from plantlytics.plans.production.stages import approx_variance_quantiles
from plantlytics.plans.warehouse.sketches import (
    approx_transfer_documents,
    estimate_from_sketches,
    frequent_moved_goods,
)
from tests.rows import move, work
from tests.support import assign_ids, collect_sorted_rows


@pytest.fixture(scope="module")
def moves():
    rng = random.Random(1)

    def sample_goods_id():
        return rng.choice(
            [None, 1, rng.randrange(2, 38), *rng.sample(range(100, 10**6), 3)]
        )

    move_dates = ["2025-12-31", "2026-01-01", "2026-01-15", "2026-02-01"]
    return [
        move(
            n,
            "A",
            1,
            rng.choice(move_dates),
            rng.randrange(20_000),
            goods_id=sample_goods_id(),
            stock_id=stock_id,
        )
        for n, stock_id in enumerate([1] * 60_000 + [2] * 150 + [None] * 50)
    ]


@pytest.fixture(scope="module")
def source(make_source, moves):
    return make_source(stock_moves=moves)


def test_distinct_counts_are_estimated_from_persisted_sketches(
    spark, source, moves, tmp_path
):
    moves_by_period = defaultdict(list)
    for row in moves:
        for month in (f"{row['moved_at']:%Y-%m}", "YEAR_TOTAL"):
            moves_by_period[row["moved_at"].year, month].append(row)

    estimates = collect_sorted_rows(
        approx_transfer_documents(spark, source, folder=tmp_path)
    )
    assert [row[:2] for row in estimates] == sorted(moves_by_period)
    for year, month, move_count, document_count, goods_count in estimates:
        rows = moves_by_period[year, month]
        assert move_count == len(rows)
        assert document_count == pytest.approx(
            len({row["stock_document_id"] for row in rows}), rel=0.03
        )
        assert goods_count == pytest.approx(
            len({row["goods_id"] for row in rows} - {None}), rel=0.03
        )
    assert (
        collect_sorted_rows(estimate_from_sketches(spark.read.parquet(str(tmp_path))))
        == estimates
    )


def test_frequent_goods(spark, source, moves):
    counts = Counter((row["stock_id"], row["goods_id"]) for row in moves)
    counts = {key: count for key, count in counts.items() if None not in key}
    totals = {
        stock_id: sum(n for key, n in counts.items() if key[0] == stock_id)
        for stock_id in (1, 2)
    }

    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(frequent_moved_goods(spark, source))
    }
    assert set(estimates) >= {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    }
    for key, (total, estimate) in estimates.items():
        assert total == totals[key[0]]
        assert counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.0005 * total


def test_variance_quantiles(spark, make_source):
    rng = random.Random(2)
    records = [
        work(
            1,
            "08:00",
            round(rng.lognormvariate(4, 1), 4),
            rng.choice([0, 50]),
            stage_id=stage_id,
        )
        for stage_id in [1] * 30_000 + [None] * 40 + [2]
    ]
    excluded_records = [
        work(1, "08:00", 5, None, stage_id=3),
        work(1, "08:00", 5, 5, deleted=None),
    ]
    source = make_source(work_records=assign_ids(records + excluded_records))

    estimates = collect_sorted_rows(approx_variance_quantiles(spark, source))
    assert [row[:2] for row in estimates] == [(None, 40), (1, 30_000), (2, 1)]
    for stage_id, count, *quantiles in estimates:
        sorted_variances = sorted(
            row["worker_minutes"] - row["standard_minutes"]
            for row in records
            if row["stage_id"] == stage_id
        )
        for probability, estimate in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.001) * count)
            max_rank = math.ceil((probability + 0.001) * count) + 1
            assert estimate in sorted_variances[max(min_rank - 1, 0) : max_rank]


@pytest.mark.parametrize(
    "job", [approx_transfer_documents, frequent_moved_goods, approx_variance_quantiles]
)
def test_empty_input_returns_no_estimates(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []
