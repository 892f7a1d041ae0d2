"""Test that reruns ingest new data, skip writes if there is none, and reject rewritten sources."""

import pytest

from plantlytics.incremental.attendance import attendance_reconciliation_upsert
from plantlytics.incremental.transfers import position_transfers_refresh
from plantlytics.sources.tables import InputError, read_table
from plantlytics.streaming.budgets import stream_budget_spend
from plantlytics.streaming.punches import stream_punch_bounds
from tests.rows import entry, move, person, posting, punch
from tests.support import assign_ids, collect_sorted_rows, write_parquet_file


def list_commit_dirs(job_dir):
    return sorted(job_dir.glob("*/commit=*"))


@pytest.mark.parametrize("files", [1, 2, 3])
def test_replay_ingests_new_file(spark, tmp_path, files):
    def write_punch_file(punch_id, person_id):
        path = tmp_path / "attendance_records.parquet" / f"{punch_id}.parquet"
        write_parquet_file(
            path,
            "attendance_records",
            [punch(person_id, "ARRIVE", "07:00", id=punch_id)],
        )

    def run_and_get_punch_counts():
        return collect_sorted_rows(
            stream_punch_bounds(spark, tmp_path, folder=tmp_path / "job"), "punch_count"
        )

    for punch_id in range(files):
        write_punch_file(punch_id, 1)
    assert run_and_get_punch_counts() == [(files,)]
    write_punch_file(files, 2)
    assert run_and_get_punch_counts() == [(1,), (files,)]
    commit_dirs = list_commit_dirs(tmp_path / "job")
    assert (
        run_and_get_punch_counts() == [(1,), (files,)]
        and list_commit_dirs(tmp_path / "job") == commit_dirs
    )
    write_punch_file(0, 3)
    with pytest.raises(InputError, match="changed or removed"):
        run_and_get_punch_counts()


def test_replay_does_not_deduplicate_new_identical_postings(
    spark, make_source, tmp_path
):
    code_lists = [entry(1, "COST_CENTER", "510"), entry(2, "ACCOUNT", "501")]
    for num_copies in (1, 3):
        source_dir = make_source(
            code_lists=code_lists, accounting_moves=[posting(2, 10)] * num_copies
        )
        source = {
            table: read_table(spark, source_dir, table)
            for table in ("code_lists", "accounting_moves")
        }
        budget_lines_df = stream_budget_spend(spark, source, folder=tmp_path, batches=1)
        assert collect_sorted_rows(budget_lines_df, "spent") == [(10 * num_copies,)]


def test_rerun_ingests_new_punches_as_new_delivery(
    spark, make_source, tmp_path, stopped_after
):
    def run_upsert(*times):
        punches = assign_ids(punch(1, "ARRIVE", time) for time in times)
        source = make_source(people=[person(1)], attendance_records=punches)
        attendance_df = attendance_reconciliation_upsert(spark, source, folder=tmp_path)
        return collect_sorted_rows(attendance_df, "last_delivery")

    with stopped_after(1):
        run_upsert("2026-03-02")
    assert run_upsert("2026-03-02") == [(1,)]
    assert run_upsert("2026-03-02", "2026-03-03") == [(1,), (4,)]
    commit_dirs = list_commit_dirs(tmp_path)
    assert (
        run_upsert("2026-03-02", "2026-03-03") == [(1,), (4,)]
        and list_commit_dirs(tmp_path) == commit_dirs
    )
    with pytest.raises(InputError, match="changed or removed"):
        run_upsert("2026-03-02", "2026-03-03 00:00:00.000001")


def test_new_reversal_restates_stored_report(spark, make_source, tmp_path):
    def run_and_get_item_counts(moves):
        source = make_source(stock_moves=moves)
        snapshots_df = position_transfers_refresh(
            spark, source, folder=tmp_path, cutoffs=()
        )
        return collect_sorted_rows(
            snapshots_df.filter("month = 'YEAR_TOTAL'"), "delivery", "items"
        )

    moves = [
        move(2 * doc_id + i, "AB"[i], 1 - 2 * i, document=doc_id)
        for doc_id in (1, 2)
        for i in (0, 1)
    ]
    assert run_and_get_item_counts(moves) == [(1, 2)]
    assert run_and_get_item_counts(
        [*moves, move(9, "A", -1, cancelled_stock_move_id=2)]
    ) == [(1, 2), (2, 1)]
