import pytest
from pyspark.sql import functions as F

from plantlytics.incremental.attendance import AttendanceStore
from plantlytics.incremental.transfers import TransferReport, TransferStore
from plantlytics.incremental.work_records import WorkRecordStore
from plantlytics.sources.schemas import SCHEMAS
from plantlytics.sources.tables import read_table
from tests.rows import activity, move, person, punch, work
from tests.support import assign_ids, collect_sorted_rows


def test_merge_keeps_highest_version_regardless_of_delivery_order(
    spark, tmp_path, make_source
):
    def make_changes(*changes):
        rows = [
            work(1, "08:00", version, id=record_id, deleted=deleted)
            for record_id, version, deleted in changes
        ]
        records_df = read_table(spark, make_source(work_records=rows), "work_records")
        return records_df.withColumn("version", F.col("worker_minutes").cast("int"))

    first_df = make_changes(
        (1, 1, False), (2, 2, None), (3, 2, True), (4, 1, False), (4, 1, False)
    )
    second_df = make_changes(
        (1, 3, False), (1, 2, True), (2, 1, False), (3, 1, False), (4, 2, True)
    )
    for scenario, deliveries in {
        "in-order": [first_df, second_df, first_df],
        "reversed": [second_df, first_df],
    }.items():
        store = WorkRecordStore(spark, tmp_path / scenario)
        for delivery_id, delivery_df in enumerate(deliveries):
            store.merge(str(delivery_id), delivery_df)
        assert collect_sorted_rows(store.read(), "id", "version") == [(1, 3), (2, 2)]
        assert store.read().columns == [*SCHEMAS["work_records"], "version"]


def test_delivery_rewrites_only_affected_person_days(
    spark, tmp_path, make_source, stopped_after
):
    people = [person(1), person(2)]
    first_source = make_source(
        people=people,
        attendance_records=assign_ids([punch(1, "ARRIVE", "07:00")]),
        work_records=assign_ids([activity(2, "08:00", "10:00")]),
    )
    second_source = make_source(
        people=people, work_records=assign_ids([work(2, "11:00", 60)], first=2)
    )
    store = AttendanceStore(spark, tmp_path)
    store.apply(1, first_source)
    with stopped_after(1):
        store.apply(2, second_source)
    assert collect_sorted_rows(store.days.read(), "person_id") == [(1,)]

    for delivery_id, source in (
        (1, first_source),
        (2, second_source),
        (2, second_source),
    ):
        store.apply(delivery_id, source)
    assert store.applied() == [1, 2]
    assert collect_sorted_rows(store.days.changed_by("2"), "person_id") == [(2,)]
    daily_rows = collect_sorted_rows(
        store.days.read(), "person_id", "work_hours", "indirect_hours", "last_delivery"
    )
    assert daily_rows == [(1, 0, 0, 1), (2, 1, 2, 2)]


@pytest.mark.parametrize("commits", [1, 2, 4])
def test_late_reversal_restates_original_month_exactly_once(
    spark, tmp_path, make_source, stopped_after, commits
):
    def make_delivery(*moves):
        return read_table(spark, make_source(stock_moves=moves), "stock_moves")

    february_kwargs = {"time": "2026-02-10", "goods_id": 2}
    report = TransferReport(TransferStore(spark, tmp_path))
    report.apply(
        "first",
        make_delivery(
            move(1, "A", -1),
            move(2, "B", 1),
            move(3, "A", -1, **february_kwargs),
            move(4, "B", 1, **february_kwargs),
        ),
    )
    late_reversal_df = make_delivery(
        move(5, "B", -1, "2026-09-01", document=2, cancelled_stock_move_id=2)
    )
    with stopped_after(commits):
        report.apply("second", late_reversal_df)
    for _ in range(2):
        report.apply("second", late_reversal_df)

    assert collect_sorted_rows(report.counts.read()) == [
        (2026, "2026-02", 1, 1, 1),
        (2026, "YEAR_TOTAL", 1, 1, 1),
    ]
    assert collect_sorted_rows(report.counts.changed_by("second"), "month") == [
        ("2026-01",),
        ("YEAR_TOTAL",),
    ]
    assert report.counts.read(after="first").count() == 3
