"""Tests for localized report export and column profiling of published reports."""

import csv
from decimal import Decimal

import pytest

from plantlytics.cli import main
from plantlytics.operators.profiles import profile_columns
from plantlytics.plans.export import (
    ColumnTranslation,
    TranslationError,
    localized_report_export,
    translate_columns,
)
from plantlytics.plans.suite import REPORTS
from plantlytics.sources.csv_files import read_csv, write_csv
from tests.rows import move
from tests.support import (
    serialize_json,
    assert_results_equal,
    parse_timestamp,
    get_physical_plan,
    collect_result,
    collect_sorted_rows,
)


def test_csv_round_trip_preserves_values(pressed, tmp_path):
    # Synthetic strings that CSV readers often corrupt, with a timestamp in a daylight-saving gap.
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "#a",
        "null",
        "\tž",
    ]
    rows = [
        (text, parse_timestamp("2026-03-29 02:30:00.000001"), Decimal("1e-9"))
        for text in texts
    ]
    schema = "text string, time timestamp_ntz, amount decimal(24,9)"
    df = pressed.createDataFrame([*rows, *rows, (None, None, None)], schema)
    write_csv(df, tmp_path / "files")
    assert_results_equal(
        collect_result(read_csv(pressed, tmp_path / "files", schema)),
        collect_result(df),
    )


def test_translates_only_exact_matches_in_specified_column(spark):
    df = spark.createDataFrame(
        [(text, text) for text in ("OK", "ok", "OK ", None)], ["a", "b"]
    )
    result = translate_columns(df, {"a": ColumnTranslation("stav", {"OK": "ano"})})
    assert result.columns == ["stav", "b"]
    assert collect_sorted_rows(result) == [
        (None, None),
        ("OK ", "OK "),
        ("ano", "OK"),
        ("ok", "ok"),
    ]


def test_inverse_translation_restores_original_report(spark, odd_source, tmp_path):
    name = "attendance_reconciliation"
    translations = {
        name: {"status": ColumnTranslation("stav", {"OK": 'Ano, "v pořádku"'})}
    }
    localized_report_export(
        spark, odd_source, folder=tmp_path, reports=[name], wordings=translations
    )
    report = REPORTS[name].build(spark, odd_source)
    schema = translate_columns(report, translations[name]).schema
    exported_df = read_csv(spark, tmp_path / name / "version=000001", schema)
    restored_df = translate_columns(
        exported_df, {"stav": ColumnTranslation("status", {'Ano, "v pořádku"': "OK"})}
    )
    assert_results_equal(collect_result(restored_df), collect_result(report))


@pytest.mark.parametrize(
    "wordings",
    [
        {"no_such_report": {}},
        {"position_transfers": {"no_such_column": ColumnTranslation("a")}},
        {"position_transfers": {"month": ColumnTranslation("Year")}},
        {"position_transfers": {"year": ColumnTranslation("rok", {"2026": "letos"})}},
    ],
)
def test_rejects_invalid_translations_before_writing(
    spark, empty_source, tmp_path, wordings
):
    options = {"folder": tmp_path, "reports": ["payroll_roster", "position_transfers"]}
    with pytest.raises(TranslationError):
        localized_report_export(spark, empty_source, wordings=wordings, **options)
    assert not list(tmp_path.iterdir())


def test_rejects_duplicate_translated_values():
    with pytest.raises(TranslationError):
        ColumnTranslation("stav", {"EXCEEDED": "Pryč", "EXHAUSTED": "Pryč"})


def test_cli_loads_translations_from_file(spark, make_source, tmp_path):
    source = make_source(stock_moves=[move(1, "A", -1), move(2, "B", 1)])
    month_translation = {"heading": "Mon. `Nr`", "texts": {"YEAR_TOTAL": "Summe"}}
    (tmp_path / "de.json").write_text(
        serialize_json(position_transfers={"month": month_translation})
    )
    report_args = ["--reports=position_transfers", f"--wordings={tmp_path}/de.json"]
    path_args = [f"--source={source}", f"--output={tmp_path}"]
    main(["export", *path_args, *report_args, "--as-of=2026-12-15"], spark)
    [csv_path] = tmp_path.rglob("*.csv")
    reader = csv.DictReader(csv_path.read_text().splitlines())
    assert [row["Mon. `Nr`"] for row in reader] == ["2026-01", "Summe"]


def test_profile_distinguishes_null_from_empty_string_and_handles_empty_input(spark):
    df = spark.createDataFrame(
        [(None, 1), ("", 1), ("a", 1), ("a ", 1), ("a", 1)], ["t", "n"]
    )
    assert collect_sorted_rows(profile_columns(df)) == [("n", 5, 0, 1), ("t", 5, 1, 3)]
    assert collect_sorted_rows(profile_columns(df.limit(0))) == [
        ("n", 0, 0, 0),
        ("t", 0, 0, 0),
    ]


def test_profile_counts_timestamps_and_numbers_without_casting_to_string(spark):
    df = spark.range(6).selectExpr(
        "id",
        "nullif(id % 3, 0) AS other_id",
        "cast(id div 2 AS decimal(18,2)) AS hours",
        "timestamp_ntz'2026-03-29 02:30' + id % 4 * INTERVAL 1 MICROSECOND AS time",
    )
    profile = profile_columns(df)
    assert "as string" not in get_physical_plan(profile)
    expected = [
        ("hours", 6, 0, 3),
        ("id", 6, 0, 6),
        ("other_id", 6, 2, 2),
        ("time", 6, 0, 4),
    ]
    assert collect_sorted_rows(profile) == expected
