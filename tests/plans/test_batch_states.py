"""Hand-computed test cases for finished and unfinished batches."""

from datetime import date

from plantlytics.plans.production.as_built import as_built_check
from plantlytics.plans.production.unfinished import work_in_progress
from tests.rows import batch, order, work
from tests.support import parse_timestamp, assign_ids, collect_sorted_rows


def test_as_built_check_compares_consumed_and_listed_parts(either_session, make_source):
    bom = [{"part_goods_id": part} for part in (11, 11, 12, None)]
    operations = [
        {"component_ids": [11, 14, None]},
        {"deleted": True, "component_ids": [15]},
    ]
    finished_batch = batch(
        1,
        made_from=[21, 21, 22, 23, 1, 404],
        goods_id=1,
        finished_at=parse_timestamp("12:00"),
    )
    finished_batch["used_batches"].append({"used_batch_id": 24, "deleted": None})
    source = make_source(
        goods=[
            {
                "id": 1,
                "workflow_id": 7,
                "bom": [*bom, {"part_goods_id": 13, "ignored": True}],
            },
            {"id": 2, "workflow_id": 7, "operations": operations},
        ],
        batches=[
            finished_batch,
            batch(2, made_from=[21], goods_id=1),
            batch(
                3, made_from=[21], goods_id=404, finished_at=parse_timestamp("12:00")
            ),
            *(
                batch(n, goods_id=part)
                for n, part in {21: 11, 22: 11, 23: 13, 24: 12}.items()
            ),
        ],
    )
    assert collect_sorted_rows(as_built_check(either_session, source)) == [
        (1, 1, 1, False, False, 1, "UNLISTED"),
        (1, 11, 1, True, True, 2, "OK"),
        (1, 12, 1, True, False, 0, "NOT_RECORDED"),
        (1, 13, 1, False, False, 1, "UNLISTED"),
        (1, 14, 1, False, True, 0, "NOT_RECORDED"),
    ]


def test_work_in_progress_includes_only_activity_before_month_end(spark, make_source):
    previous_june = parse_timestamp("2025-06-01")
    january_close = parse_timestamp("2026-02-01")
    december = parse_timestamp("2026-12-01")
    source = make_source(
        sales_orders=[order(1)],
        batches=[
            batch(
                1,
                sales_order_item_id=100,
                created_at=previous_june,
                finished_at=parse_timestamp("2026-03-01"),
            ),
            batch(
                2,
                sales_order_item_id=100,
                created_at=january_close,
                finished_at=parse_timestamp("2026-03-05"),
            ),
            batch(3, created_at=december),
            batch(4),
            batch(5, created_at=previous_june, production_batch=False),
        ],
        work_records=assign_ids(
            [
                work(1, "2025-07-01", 60, 50, batch_id=1),
                work(1, "2026-02-01", -10, batch_id=1),
                work(1, "2026-03-01", 500, 500, batch_id=1),
                work(1, "2026-02-10", 500, 500, batch_id=2, deleted=True),
                work(1, "2026-12-10", 500, 500, batch_id=3) | {"started_at": None},
            ]
        ),
    )
    assert collect_sorted_rows(work_in_progress(spark, source)) == [
        (
            date(2026, 1, 1),
            1,
            1,
            1,
            previous_june,
            parse_timestamp("2025-07-01"),
            60,
            50,
        ),
        (date(2026, 2, 1), 1, 2, 1, previous_june, january_close, 50, 50),
        (date(2026, 12, 1), None, 1, 0, december, None, 0, 0),
    ]
