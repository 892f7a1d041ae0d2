import random
from collections import Counter

import pytest

from plantlytics.sources.ledger_files import (
    LedgerStore,
    read_ledger_export,
    write_ledger_export,
)
from plantlytics.sources.punch_files import PunchStore, serialize_punches
from plantlytics.sources.schemas import SCHEMAS
from plantlytics.sources.tables import read_table
from tests.rows import entry, person, posting
from tests.support import (
    serialize_json,
    assert_results_equal,
    collect_result,
    collect_sorted_rows,
    run_duckdb_query,
)


def test_ledger_export_round_trip_preserves_all_values(pressed, make_source, tmp_path):
    # Generate synthetic strings from characters that need special handling in CSV.
    rng = random.Random(1)
    tokens = [*"\",\\ \t\n\r#;'", "\r\n", '""', "ž", "😀", "﻿", "null", "\\N"]
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=5)) for _ in range(500)),
    ]
    moves = [
        posting(
            2**62,
            "-999999999999999.9999",
            "0.0001",
            "2026-03-29 02:30:00.000001",
            text=text,
        )
        for text in (*texts, "long " * 30_000)
    ]
    original_df = read_table(
        pressed, make_source(accounting_moves=[*moves, {}]), "accounting_moves"
    )
    write_ledger_export(original_df, tmp_path / "export", rows_per_file=100)
    assert_results_equal(
        collect_result(read_ledger_export(pressed, tmp_path / "export")),
        collect_result(original_df),
    )


def test_rejects_ledger_export_with_mismatched_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        ",".join(reversed(SCHEMAS["accounting_moves"])) + "\n"
    )
    with pytest.raises(Exception, match="header"):
        read_ledger_export(spark, tmp_path).collect()


def test_reloading_export_overwrites_only_its_own_rows(spark, make_source, tmp_path):
    reference_source = make_source(
        code_lists=[entry(1, "COST_CENTER"), entry(2, "ACCOUNT")],
        accounting_documents=[{"id": 3}],
    )
    store = LedgerStore(spark, tmp_path / "store")

    def load_export(export_name, dir_name, moves):
        moves_df = read_table(
            spark, make_source(accounting_moves=moves), "accounting_moves"
        )
        write_ledger_export(moves_df, tmp_path / dir_name)
        store.load(export_name, tmp_path / dir_name, reference_source)

    load_export(
        "february", "first", [posting(2, 1, time="2026-02-01", cost_center_id=None)]
    )
    load_export("march", "second", [posting(2, 9), posting(9, 9)])
    corrected_moves = [
        posting(2, 2, accounting_document_id=3),
        posting(2, 2, accounting_document_id=3),
        posting(1) | {"time": None},
        posting(1),
        posting(2, accounting_document_id=9),
        posting(2, 5, accounting_document_id=9, cost_center_id=9),
        posting(2, 6, cost_center_id=2),
    ]
    load_export("march", "third", corrected_moves)

    assert collect_sorted_rows(store.ledger(), "export", "debit_amount") == [
        ("february", 1),
        *[("march", 2)] * 2,
    ]
    assert collect_sorted_rows(store.quarantine(), "outcome", "debit_amount") == [
        ("NO_AMOUNT", None),
        ("NO_TIME", None),
        ("UNKNOWN_ACCOUNT", None),
        ("UNKNOWN_CENTER", 6),
        ("UNKNOWN_DOCUMENT", 5),
    ]
    assert sum(row.row_count for row in store.summary().collect()) == 8
    assert list(
        tmp_path.glob("store/export=february/*/area=ledger/month=2026-02-01/*.parquet")
    )


def test_valid_punches_are_deduplicated_and_stored_unchanged(
    pressed, odd_source, tmp_path
):
    lines_df = serialize_punches(read_table(pressed, odd_source, "attendance_records"))
    lines_df.union(lines_df).write.text(str(tmp_path / "inbox"))
    store = PunchStore(pressed, tmp_path / "store")
    for _ in range(2):
        store.load(tmp_path / "inbox", read_table(pressed, odd_source, "people"))

    valid_punches_sql = """FROM attendance_records WHERE "time" IS NOT NULL AND type IN ('ARRIVE', 'LEAVE')
               AND person_id IN (SELECT id FROM people)"""
    assert_results_equal(
        collect_result(store.accepted.read()),
        run_duckdb_query(odd_source, valid_punches_sql),
    )
    assert (
        sum(row.line_count for row in store.summary().collect()) == 2 * lines_df.count()
    )


def test_every_punch_line_gets_one_outcome(spark, make_source, tmp_path):
    def make_line(punch_id, **overrides):
        fields = {
            "id": punch_id,
            "person_id": 1,
            "type": "ARRIVE",
            "time": "2026-03-02T06:00:00",
        }
        return serialize_json(fields, **overrides)

    # Synthetic malformed JSON lines.
    malformed_lines = [
        make_line(1)[:-1],
        make_line(1)[:-1],
        make_line(2) + make_line(3),
        "",
        "noise",
        "{'id': 4}",
    ]
    first_delivery = {
        "MALFORMED": malformed_lines,
        "NO_ID": [f"[{make_line(4)}]", "{}", make_line(None)],
        "BAD_FIELD": [
            make_line(11, is_break="yes"),
            make_line(12, created_at="noon"),
            make_line("thirteen"),
        ],
        "ACCEPTED": [make_line(1)],
        "RESENT": [make_line(1), make_line(1, type="LEAVE"), make_line(5, time=None)],
        "NO_TIME": [make_line(5, time=None)],
        "BAD_TYPE": [make_line(6, type="arrive"), make_line(7, type=None)],
        "UNKNOWN_PERSON": [make_line(8, person_id=2), make_line(9, person_id=None)],
    }
    second_delivery = {
        "RESENT": [make_line(1), make_line(6, type="arrive"), make_line(8)],
        "ACCEPTED": [make_line(10), make_line(11)],
    }

    people_df = read_table(spark, make_source(people=[person(1)]), "people")
    store = PunchStore(spark, tmp_path / "store")
    expected_counts = Counter()
    (tmp_path / "inbox").mkdir()
    for delivery_id, delivery in enumerate((first_delivery, second_delivery)):
        labeled_lines = [
            (outcome, line) for outcome, lines in delivery.items() for line in lines
        ]
        (tmp_path / "inbox" / f"{delivery_id}.jsonl").write_text(
            "".join(f"{line}\n" for _, line in labeled_lines)
        )
        store.load(tmp_path / "inbox", people_df)
        expected_counts.update(pair for pair in labeled_lines if pair[0] != "ACCEPTED")

    quarantined_rows = collect_sorted_rows(
        store.quarantine.read(), "outcome", "line", "copies"
    )
    assert (
        sum((Counter({row[:2]: row[2]}) for row in quarantined_rows), Counter())
        == expected_counts
    )
    assert collect_sorted_rows(store.accepted.read(), "id") == [(1,), (10,), (11,)]
