"""Test that order tracing scales with input and output size, not with the number of graph paths."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from plantlytics.jobs import JOBS
from plantlytics.specifications import build_specification_query
from tests.rows import batch, break_punches, match, order, person, punch, request
from tests.support import (
    serialize_json,
    assert_results_equal,
    parse_timestamp,
    assign_ids,
    collect_result,
    run_duckdb_query,
)

HUB_ID = 10_000


def plant_with_hubs(n):
    """Build source tables with three graphs, each with a hub whose fan-in and fan-out are n.

    The graphs are the batch genealogy, the supply plan and the bill of materials. In each, all
    downstream nodes lead to the same order. One batch has an outlier creation date.
    """
    upstream_ids = range(1, n + 1)
    downstream_ids = range(HUB_ID + 1, HUB_ID + n + 1)
    top_id = 2 * HUB_ID
    batch_fields = {"created_at": parse_timestamp("2026-03-01")}

    def make_product(goods_id, parts=(), **overrides):
        bom = [{"part_goods_id": part} for part in parts]
        operations = [{"component_ids": list(parts)}]
        return {
            "id": goods_id,
            "workflow_id": goods_id,
            "bom": bom,
            "operations": operations,
            **overrides,
        }

    return {
        "sales_orders": [order(1, PLAN_NO="P")],
        "batches": [
            *(
                batch(k, production_batch=k % 2 == 0, goods_id=k, **batch_fields)
                for k in upstream_ids
            ),
            batch(HUB_ID, upstream_ids),
            *(batch(batch_id, [HUB_ID]) for batch_id in downstream_ids),
            batch(top_id, downstream_ids, sales_order_item_id=100),
            batch(top_id + 1, goods_id=HUB_ID, sales_order_item_id=100, **batch_fields),
            batch(top_id + 2, goods_id=1, created_at=parse_timestamp("2020-01-01")),
        ],
        "supply_demand_matches": [
            *(match(supply_id, HUB_ID) for supply_id in upstream_ids),
            *(
                edge
                for supply_id in downstream_ids
                for edge in (match(HUB_ID, supply_id), match(supply_id, top_id))
            ),
            match(top_id, demand=100),
        ],
        "goods": [
            *(make_product(goods_id) for goods_id in upstream_ids),
            # Give each part its own assembly so that parts cannot share a traversal.
            *(make_product(-goods_id, [goods_id]) for goods_id in upstream_ids),
            make_product(HUB_ID, upstream_ids),
            *(make_product(goods_id, [HUB_ID]) for goods_id in downstream_ids),
            make_product(
                top_id, downstream_ids, free_attributes=serialize_json(PLAN=["P"])
            ),
        ],
    }


@pytest.fixture(scope="module")
def plants(make_source):
    return {n: make_source(**plant_with_hubs(n)) for n in (150, 300)}


@pytest.fixture
def stored(monkeypatch):
    """Capture the DataFrames checkpointed during the test."""
    checkpoints = []
    original_checkpoint = DataFrame.checkpoint

    def record_checkpoint(df):
        checkpoints.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", record_checkpoint)
    return checkpoints


@pytest.mark.parametrize(
    "job",
    [
        "best_order",
        "order_candidates",
        "plan_number_candidates",
        "nearest_batch_candidate",
        "planning_walk",
        "linked_orders",
        "genealogy_paths",
        "batch_rolled_up_labor",
        "material_recall_trace",
    ],
)
def test_checkpointed_rows_scale_linearly_with_hub_size(spark, plants, stored, job):
    row_counts = {}
    for n, source in plants.items():
        assert_results_equal(
            collect_result(JOBS[job](spark, source)),
            run_duckdb_query(source, build_specification_query(job)),
        )
        row_counts[n] = sum(df.count() for df in stored)
        stored.clear()
    assert row_counts[300] < 2.2 * row_counts[150] and row_counts[300] < 300 * 300 / 2


def test_punches_without_request_are_filtered_before_checkpoint_and_sort(
    pressed, make_source, stored
):
    def make_daily_punches(person_id, day):
        breaks = break_punches(
            person_id, *(f"{day} 15:{minute}" for minute in (10, 20, 30, 50))
        )
        return [*breaks, punch(person_id, "LEAVE", f"{day} 17:00")]

    punches = [
        *make_daily_punches(1, "2026-03-02"),
        *make_daily_punches(1, "2025-01-01"),
        *make_daily_punches(2, "2026-03-02"),
    ]
    source = make_source(
        people=[person(1), person(2)],
        process_executions=assign_ids([request(1)]),
        attendance_records=assign_ids(punches),
    )
    [row] = JOBS["overtime_net_hours"](pressed, source).collect()
    assert (row.break_hours, row.net_hours) == (0.5, 2.5)
    # In this session, a day with four break punches is checkpointed before it is sorted.
    punch_dfs = [
        df.select("person_id", "time") for df in stored if "time" in df.columns
    ]
    person_years = [
        (row[0], row[1].year) for df in punch_dfs for row in df.dropna().collect()
    ]
    assert len(person_years) >= 5 and set(person_years) == {(1, 2026)}
