"""Verify that candidate pruning in ``best_order`` never changes the selected order."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

from plantlytics.plans.production.attribution import best_order
from plantlytics.specifications import build_specification_query
from tests.rows import batch, match, order
from tests.support import (
    serialize_json,
    assert_results_equal,
    parse_timestamp,
    collect_result,
    run_duckdb_query,
)

# Fraction of batches linked directly to an order item, by the dataset's dominant evidence type.
ORDERED_SHARE = {"genealogy": 0.35, "plan": 0, "plan number": 0.1, "nearest batch": 0.6}


def generate_production_data(rng, first_id, evidence_type):
    """Yield densely linked rows for ten batches, six products and three orders, with many ties."""
    batch_ids, goods_ids, order_ids = (
        range(first_id, first_id + count) for count in (10, 6, 3)
    )
    supply_ids = [*batch_ids, *(-(10**6) - order_id for order_id in order_ids)]

    def sample_or_null(probability, value):
        return value if rng.random() < probability else None

    def pick_creation_time():
        offset = timedelta(
            days=45 * rng.randrange(15), microseconds=rng.choice([0, 0, 1])
        )
        return sample_or_null(0.95, parse_timestamp("2025-01-01") + offset)

    def pick_item_id():
        return 100 * rng.choice(order_ids)

    for row_id in order_ids:
        plan_number = rng.choice(order_ids[:2])
        yield "sales_orders", order(row_id, PLAN_NO=plan_number) | {
            "created_at": pick_creation_time()
        }
    for row_id in goods_ids:
        plan_attributes = serialize_json(PLAN=[str(rng.choice(order_ids))])
        goods_row = {
            "id": row_id,
            "workflow_id": rng.choice(goods_ids[:4]),
            "free_attributes": sample_or_null(
                0.4 * (evidence_type == "plan number"), plan_attributes
            ),
            "bom": [
                {"part_goods_id": part_id}
                for part_id in rng.sample(goods_ids, rng.randrange(3))
            ],
            "operations": [{"component_ids": [rng.choice(goods_ids)]}],
        }
        yield "goods", goods_row
    for row_id in batch_ids:
        batch_row = batch(
            row_id,
            made_from=rng.sample(
                batch_ids, rng.randrange(5) * (evidence_type == "genealogy")
            ),
            goods_id=rng.choice(goods_ids),
            created_at=pick_creation_time(),
            sales_order_item_id=sample_or_null(
                ORDERED_SHARE[evidence_type], pick_item_id()
            ),
            consuming_sales_order_ids=sample_or_null(0.05, [rng.choice(order_ids)]),
        )
        yield "batches", batch_row
    for _ in range(rng.randrange(10, 45) * (evidence_type == "plan")):
        link = rng.choices(supply_ids, k=2)
        yield "supply_demand_matches", match(
            *link, sample_or_null(0.15, pick_item_id()), rng.random() < 0.5
        )


def test_best_order_matches_specification_on_densely_linked_data(spark, make_source):
    rng, tables = random.Random(1), defaultdict(list)
    for first_id in range(-3000, 6000, 20):
        for table, row in generate_production_data(
            rng, first_id, rng.choice(list(ORDERED_SHARE))
        ):
            tables[table].append(row)
    source = make_source(**tables)

    expected = run_duckdb_query(source, build_specification_query("best_order"))
    priority_counts = Counter(priority for _, _, priority, *_ in expected.rows)
    assert len(priority_counts) == 6 and min(priority_counts.values()) > 50
    assert_results_equal(collect_result(best_order(spark, source)), expected)
