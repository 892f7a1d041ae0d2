"""Test streaming jobs with file-by-file input, restarts between files, and mid-batch failures."""

from itertools import count
from pathlib import Path

import pytest

from plantlytics.sources.tables import read_table
from plantlytics.streaming.budgets import BudgetSpend
from plantlytics.streaming.labor import LaborWindows
from plantlytics.streaming.overtime import OvertimeDepartures
from plantlytics.streaming.punches import (
    BreakPairs,
    PresenceBoard,
    PunchBounds,
    stream_punch_bounds,
)
from plantlytics.streaming.runner import read_stream
from plantlytics.streaming.transfers import TransferStream
from tests.rows import (
    entry,
    generated_punch,
    move,
    person,
    posting,
    punch,
    request,
    work,
)
from tests.support import (
    serialize_json,
    parse_timestamp,
    collect_sorted_rows,
    write_parquet_file,
)


class LandingZone:
    """Input directory that exposes one table's Parquet files as a streaming source."""

    def __init__(self, spark, folder: Path, table: str):
        self._folder = folder / table
        self._table = table
        self._ids = count(1)
        self._folder.mkdir()
        self.stream = read_stream(spark, self._folder, table)

    def receive(self, *rows):
        rows = [{"id": next(self._ids), **row} for row in rows]
        write_parquet_file(
            self._folder / f"{next(self._ids)}.parquet", self._table, rows
        )
        return self.stream


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: LandingZone(spark, tmp_path, table)


def test_batch_retried_after_failure_is_counted_once(
    spark, tmp_path, inbox, stopped_after
):
    punch_inbox = inbox("attendance_records")
    job = PunchBounds(spark, tmp_path)
    with stopped_after(1):
        job.start(punch_inbox.receive(punch(1, "ARRIVE", "07:00"))).awaitTermination()
    punch_inbox.receive(punch(1, "ARRIVE", "06:00"), punch(1, None, "09:00"))
    job.start(punch_inbox.stream).awaitTermination()
    assert collect_sorted_rows(
        job.days.read(), "arrived_at", "left_at", "punch_count"
    ) == [(parse_timestamp("06:00"), None, 3)]


def test_late_punch_does_not_change_presence_board(spark, tmp_path, inbox, make_source):
    punch_inbox = inbox("attendance_records")
    job = PresenceBoard(
        spark, tmp_path, read_table(spark, make_source(people=[person(1)]), "people")
    )
    query = job.start(punch_inbox.stream, every="100 milliseconds")
    try:
        for row in (
            punch(1, "LEAVE", "11:00", is_break=True),
            punch(1, "ARRIVE", "2025-01-01"),
        ):
            punch_inbox.receive(row, row | {"person_id": 2})
            query.processAllAvailable()
            assert collect_sorted_rows(job.board.read(), "person_id", "presence") == [
                (1, "ON_BREAK")
            ]
    finally:
        query.stop()


def test_late_punches_complete_and_split_breaks(spark, tmp_path, inbox, stopped_after):
    punch_inbox = inbox("attendance_records")
    job = BreakPairs(spark, tmp_path)

    def ingest_and_get_breaks(kind, time):
        job.start(
            punch_inbox.receive(punch(1, kind, time, is_break=True))
        ).awaitTermination()
        return collect_sorted_rows(job.breaks.read(), "left_at", "break_seconds")

    with stopped_after(1):
        ingest_and_get_breaks("LEAVE", "09:00")
    assert ingest_and_get_breaks("ARRIVE", "09:10") == [(parse_timestamp("09:00"), 600)]
    assert ingest_and_get_breaks("LEAVE", "09:09") == [
        (parse_timestamp("09:00"), None),
        (parse_timestamp("09:09"), 60),
    ]


def test_late_request_excludes_its_generated_punch_from_other_requests(
    spark, tmp_path, inbox
):
    process_inbox = inbox("process_executions")
    punch_inbox = inbox("attendance_records")
    job = OvertimeDepartures(spark, tmp_path)

    def run_and_get_departures():
        job.start(process_inbox.stream, punch_inbox.stream).awaitTermination()
        return dict(collect_sorted_rows(job.actuals.read(), "planned_to", "actual_to"))

    process_inbox.receive(request(1, end="16:00"))
    assert run_and_get_departures() == {parse_timestamp("16:00"): None}
    punch_inbox.receive(
        punch(1, "LEAVE", "17:00"), generated_punch(1, "LEAVE", "18:00")
    )
    assert run_and_get_departures() == {
        parse_timestamp("16:00"): parse_timestamp("18:00")
    }
    process_inbox.receive(request(1, start="17:30", end="18:00"))
    assert run_and_get_departures() == {
        parse_timestamp("16:00"): parse_timestamp("17:00"),
        parse_timestamp("18:00"): None,
    }


def test_credit_clears_exceeded_budget_status(
    spark, tmp_path, inbox, make_source, stopped_after
):
    budget_json = serialize_json(rozpocet_2026_510=100)
    accounts = [
        entry(account_id, "ACCOUNT", "501", free_attributes=budget_json)
        for account_id in (2, 3)
    ]
    source = make_source(code_lists=[entry(1, "COST_CENTER", "510"), *accounts])
    move_inbox = inbox("accounting_moves")
    job = BudgetSpend(spark, tmp_path, source)

    def get_budget_lines():
        return collect_sorted_rows(job.lines.read(), "account_id", "spent", "status")

    with stopped_after(1):
        job.start(
            move_inbox.receive(posting(2, 60.002), posting(2, 60.002))
        ).awaitTermination()
    assert get_budget_lines() == [(2, 120, "EXCEEDED"), (3, 0, "WITHIN_BUDGET")]
    job.start(move_inbox.receive(posting(2, credit=20.004))).awaitTermination()
    assert get_budget_lines() == [(2, 100, "EXHAUSTED"), (3, 0, "WITHIN_BUDGET")]


def test_transfers_are_detected_retracted_and_restored(spark, tmp_path, inbox):
    move_inbox = inbox("stock_moves")
    job = TransferStream(spark, tmp_path)

    def ingest_and_count_transfers(*rows):
        job.start(move_inbox.receive(*rows)).awaitTermination()
        return job.transfers.read().count()

    def make_reversal(move_id, original_id):
        return move(
            move_id,
            None,
            0,
            document=9,
            document_type="ISSUE",
            cancelled_stock_move_id=original_id,
        )

    assert (
        ingest_and_count_transfers(move(1, "A", -5), make_reversal(2, original_id=4))
        == 0
    )
    assert ingest_and_count_transfers(move(3, "B", 5), move(4, "B", 5)) == 1
    assert ingest_and_count_transfers(move(5, "C", 1)) == 0
    assert ingest_and_count_transfers(make_reversal(6, original_id=5)) == 1


def test_sliding_windows_count_retried_batch_once(
    spark, tmp_path, inbox, stopped_after
):
    work_inbox = inbox("work_records")
    job = LaborWindows(spark, tmp_path, days=2)
    with stopped_after(1):
        job.start(
            work_inbox.receive(work(1, "2026-03-02 23:59", 10, 7))
        ).awaitTermination()
    job.start(work_inbox.receive(work(1, "2026-03-01 00:00", 5, 1))).awaitTermination()
    assert collect_sorted_rows(
        job.windows.read(), "window_end", "record_count", "variance_minutes"
    ) == [
        (parse_timestamp("2026-03-02"), 1, 4),
        (parse_timestamp("2026-03-03"), 2, 7),
        (parse_timestamp("2026-03-04"), 1, 3),
    ]


def test_replays_table_in_multiple_micro_batches(spark, make_source, tmp_path):
    source = make_source(
        attendance_records=[
            punch(1, "ARRIVE", "07:00", id=punch_id) for punch_id in range(4)
        ]
    )
    daily_bounds_df = stream_punch_bounds(spark, source, folder=tmp_path, batches=2)
    assert collect_sorted_rows(daily_bounds_df, "punch_count") == [(4,)]
    assert PunchBounds(spark, tmp_path).days.labels() == ["batch-0", "batch-1"]


def test_overtime_batch_reads_only_affected_month_partitions(spark, tmp_path, inbox):
    process_inbox = inbox("process_executions")
    punch_inbox = inbox("attendance_records")
    job = OvertimeDepartures(spark, tmp_path)
    days = ["2026-01-10", "2026-02-10", "2026-04-10"]
    overnight_request = request(2, "2026-03-31 22:00", "2026-04-01 02:00")
    process_inbox.receive(
        overnight_request, *(request(1, f"{day} 14:00", f"{day} 18:00") for day in days)
    )
    punch_inbox.receive(*(punch(1, "LEAVE", f"{day} 15:00") for day in days))
    job.start(process_inbox.stream, punch_inbox.stream).awaitTermination()

    february_files = list(tmp_path.glob("*/commit=*/in_month=2026-02-01/*.parquet"))
    for path in february_files:
        path.write_bytes(b"damaged on purpose, so that opening it fails")
    late_punches = [punch(1, "LEAVE", f"{day} 16:00") for day in days[::2]]
    punch_inbox.receive(*late_punches, punch(2, "LEAVE", "2026-04-01 01:00"))
    job.start(process_inbox.stream, punch_inbox.stream).awaitTermination()
    assert len(february_files) == 2
    assert [
        actual_to.hour
        for (actual_to,) in collect_sorted_rows(job.actuals.read(), "actual_to")
    ] == [16, 15, 1, 16]
