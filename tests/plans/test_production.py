"""Hand-computed test cases for the production jobs. Each batch covers one scenario."""

from datetime import timedelta
from decimal import Decimal

import pytest

from plantlytics.plans.production.attribution import SearchLimits
from plantlytics.plans.production.genealogy import batch_genealogy
from plantlytics.plans.production.labor import labor_variance, labor_variance_by_order
from plantlytics.plans.production.supply import (
    linked_orders,
    planning_walk,
    supply_closure,
)
from tests.rows import batch, entry, match, order, work
from tests.support import (
    serialize_json,
    parse_timestamp,
    collect_by_key,
    assign_ids,
    collect_sorted_rows,
    get_column_values,
)


def test_genealogy_stops_at_depth_twenty(spark, make_source):
    source = make_source(batches=[batch(n, made_from=[n - 1]) for n in range(22)])
    reachable_df = batch_genealogy(spark, source).filter("batch_id = 0")
    assert collect_sorted_rows(reachable_df, "reached_batch_id", "depth") == [
        (n, n) for n in range(21)
    ]


class TestSupplyWalks:
    @pytest.fixture(scope="class")
    @classmethod
    def source(cls, make_source):
        matches = [
            match(1, -5),
            match(-5, -6, demand=100, is_batch=False),
            match(2, 20, demand=200),
            match(20, demand=201),
            match(3, 30),
            match(30, 3),
            match(3, 31, is_batch=False),
            match(31, demand=300),
        ]
        return make_source(
            batches=[batch(1), batch(2), batch(3)], supply_demand_matches=matches
        )

    def test_closure_continues_past_demands_and_follows_only_batch_edges(
        self, spark, source
    ):
        closure_df = supply_closure(spark, source).filter("batch_id <> supply_id")
        assert collect_sorted_rows(closure_df) == [(1, -5), (2, 20), (3, 30)]

    def test_planning_walk_stops_at_demand_and_ignores_cycles(self, spark, source):
        assert collect_sorted_rows(planning_walk(spark, source)) == [
            (1, -5, 100, 1),
            (2, 2, 200, 0),
        ]


def test_deleted_order_item_still_links_to_order(spark, make_source):
    source = make_source(
        batches=[batch(1, sales_order_item_id=100)],
        sales_orders=[{"id": 1, "order_items": [{"id": 100, "deleted": True}]}],
    )
    assert collect_sorted_rows(linked_orders(spark, source)) == [(1, 1, "DIRECT")]


def test_labor_variance_compares_records_with_output_to_stage_total(spark, make_source):
    def make_evidence_record(start, standard_minutes, quantity=1, **overrides):
        return work(
            1,
            start,
            None,
            standard_minutes,
            quantity,
            kind="EVIDENCE",
            stage_id=1,
            **overrides,
        )

    records = [
        make_evidence_record("2026-01-21 08:00", 30),
        make_evidence_record("08:00", 20, finished_at=parse_timestamp("09:00")),
        make_evidence_record("11:30", None, quantity=0),
    ]
    source = make_source(
        work_records=assign_ids(records), code_lists=[entry(1, "STAGE", "SAW")]
    )
    rows = labor_variance(
        spark, source, as_of=parse_timestamp("12:00"), base_url="https://x.test"
    ).collect()
    assert [get_column_values(row, "duration norm_time diff_time") for row in rows] == [
        (30, 0, 30),
        (60, 50, 10),
    ]
    assert get_column_values(rows[0], "workplace batch_label batch_url") == (
        "SAW",
        "  ",
        "https://x.test/batch/",
    )
    assert (
        labor_variance(spark, source, as_of=parse_timestamp("12:00"), days=41).count()
        == 3
    )


class TestAttribution:
    @pytest.fixture(scope="class")
    @classmethod
    def findings(cls):
        return []

    @pytest.fixture(scope="class")
    @classmethod
    def records(cls, spark, make_source, findings):
        def make_batch(batch_id, goods_id, created_at, **overrides):
            return batch(
                batch_id,
                goods_id=goods_id,
                created_at=created_at and parse_timestamp(created_at),
                **overrides,
            )

        source = make_source(
            work_records=[
                work(1, f"08:{n:02}", 10, 7.55, id=n, batch_id=n) for n in range(1, 11)
            ],
            sales_orders=[
                order(
                    1,
                    SN=" 77 ",
                    MACHINE_NO="typed",
                    MACHINE_TYPE_TEXT="",
                    JIRA_MACHINE_TYPE="Saw",
                ),
                order(3),
                order(4, SN="see plate", MACHINE_NO="typed"),
                order(5, "2026-02-01", PLAN_NO=7),
                order(6, "2026-06-01", PLAN_NO="7"),
                order(9),
            ],
            goods=[
                {"id": 50},
                {
                    "id": 51,
                    "bom": [{"part_goods_id": 50}],
                    "free_attributes": serialize_json(PLAN=["7"]),
                },
                {"id": 60, "free_attributes": serialize_json(PLAN=[7])},
                {"id": 61, "workflow_id": 1},
                {"id": 62, "workflow_id": 1, "operations": [{"component_ids": [60]}]},
            ],
            batches=[
                batch(
                    1,
                    sales_order_item_id=100,
                    serial_numbers=[{"id": 77, "serial_number": "S1"}],
                ),
                batch(2, consuming_sales_order_ids=[9]),
                batch(20, made_from=[2]),
                batch(21, made_from=[20], sales_order_item_id=300),
                batch(22, made_from=[20], sales_order_item_id=400),
                batch(3, consuming_sales_order_ids=[9, 3, 404]),
                batch(4),
                make_batch(5, 50, "2026-03-01"),
                make_batch(6, 60, "2026-03-01"),
                make_batch(61, 61, "2026-02-27 12:00", sales_order_item_id=300),
                make_batch(62, 61, "2026-03-02 12:00", sales_order_item_id=300),
                make_batch(63, 60, "2026-03-11 00:00:01", sales_order_item_id=900),
                make_batch(7, 50, None),
                make_batch(8, 60, "2026-03-21 00:00:01"),
                batch(9),
            ],
            supply_demand_matches=[match(4, -5), match(-5, demand=900, is_batch=False)],
        )
        report = labor_variance_by_order(
            spark,
            source,
            as_of=parse_timestamp("12:00"),
            limits=SearchLimits(time_distance=timedelta(days=10)),
            on_unreadable=findings.append,
        )
        return collect_by_key(report, "id")

    @pytest.mark.parametrize(
        ("batch_id", "expected"),
        [
            pytest.param(1, (1, "DIRECT", 0, 1), id="own item"),
            pytest.param(
                2,
                (4, "PRODUCTION_CHAIN", 2, 22),
                id="a deep item beats an own consumer",
            ),
            pytest.param(
                3, (9, "PRODUCTION_CHAIN", 0, 3), id="highest consumer that exists"
            ),
            pytest.param(
                4, (9, "PLANNING", 1, None), id="a planned supply links no batch"
            ),
            pytest.param(
                5, (5, "BOM_PLAN", 1, None), id="the plan's order nearest in time"
            ),
            pytest.param(
                6,
                (3, "BOM_TIME_ESTIMATE", 1, 61),
                id="equally near, so the lower batch",
            ),
            pytest.param(
                7, (6, "BOM_PLAN", 1, None), id="undated, so the plan's highest order"
            ),
            pytest.param(
                8, (9, "BOM_TIME_ESTIMATE", 0, 63), id="the time limit is inclusive"
            ),
            pytest.param(9, (None, None, None, None), id="no evidence"),
            pytest.param(10, (None, None, None, None), id="no such batch"),
        ],
    )
    def test_attributes_batch_to_order(self, records, batch_id, expected):
        columns = "sales_order_id assignment_type assignment_depth linked_batch_id"
        assert get_column_values(records[batch_id], columns) == expected

    def test_days_difference_is_set_only_for_time_estimates(self, records):
        assert [records[n].assignment_days_difference for n in (5, 6)] == [
            None,
            Decimal("1.5"),
        ]

    def test_rounds_metrics_independently(self, records):
        assert get_column_values(records[1], "norm_time diff_time") == (
            Decimal("7.6"),
            Decimal("2.5"),
        )

    def test_resolves_machine_type_and_serial_number(self, records, findings):
        assert get_column_values(records[1], "machine_type serial_number") == (
            "Saw",
            "S1",
        )
        assert records[2].serial_number == "typed"
        assert collect_sorted_rows(*findings, "row_id", "raw_value") == [
            (4, "see plate")
        ]

    def test_sorts_by_start_time_descending(self, records):
        assert list(records) == list(range(10, 0, -1))
