import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plantlytics.functions import attributes, numbers, text, times
from plantlytics.functions.columns import is_not_true
from tests.support import parse_timestamp


@pytest.fixture
def check(pressed):
    """Assert that an expression over column ``x`` maps each input to its expected output."""

    def check_cases(expression, cases, input_type="string"):
        df = pressed.createDataFrame([(value,) for value in cases], f"x {input_type}")
        assert dict(df.select("x", expression).collect()) == cases

    return check_cases


def test_attribute_preserves_strings_and_number_formatting(check):
    check(
        attributes.attribute("x", "a"),
        {
            '{"a": " Žluť\\n"}': " Žluť\n",
            '{"a": 12345678.90}': "12345678.90",
            '{"b":1.0,"a":-1E+3}': "-1E+3",
            '{"b": "\\": 1.50, \\\\", "c": [1.0, {"a": 2}], "a": -0}': "-0",
            '{"a": "at: 1.50"}': "at: 1.50",
            '{"a": true}': "true",
            '{"a": null}': None,
            '{"A": 1}': None,
            None: None,
        },
    )


def test_attribute_is_null_for_non_object_or_malformed_json(check):
    # Synthetic invalid documents.
    documents = [
        '[{"a": 1}]',
        '"a"',
        "7",
        "",
        '{"a": 1',
        "{'a': 1}",
        '{"a": 007}',
        '{"a": NaN}',
    ]
    check(attributes.attribute("x", "a"), dict.fromkeys(documents))


def test_attribute_is_found_at_the_end_of_a_very_long_document(check):
    filler = {f"key {i}": ['"\\' * 20, i] for i in range(5000)}
    document = json.dumps({"note": 'x\\"' * 100_000, **filler})[:-1] + ', "a": 1.10}'
    check(attributes.parse_attribute_map("x")["a"], {document: "1.10"})


def test_extract_string_elements_returns_distinct_top_level_strings(check):
    check(
        F.array_join(attributes.extract_string_elements("x", "PLAN"), "|"),
        {
            '{"PLAN": ["7", 8, null, ["9"], "7", " 7"]}': "7| 7",
            '{"PLAN": [7]}': "",
            '{"PLAN": "7"}': None,
            '{"PLAN": "[\\"7\\"]"}': None,
            "{}": None,
        },
    )


def test_parse_number(check):
    valid = {" 12.50 ": "12.5", "-.5": "-0.5", "+5.": "5", "1e3": "1000", "0": "0"}
    invalid = ["", " ", "\t1", "1\n", "1,5", "1 000", "NaN", ".", "1e", "٣", None]
    check(
        attributes.parse_number("x"),
        {raw: Decimal(expected) for raw, expected in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_parse_integer(check):
    check(
        attributes.parse_integer("x"),
        {
            " +07 ": 7,
            str(-(2**63)): -(2**63),
            str(2**63): None,
            "7.0": None,
            "7\t": None,
            "": None,
        },
    )


def test_parse_timestamp(check):
    invalid = [
        "2026-02-30",
        "2026-03-02 24:00",
        "2026-03-02 10:00:60",
        "2026-03-02  10:00",
        "2026-03-02T10:00Z",
        "2026-03-02 10",
        "2026-3-2",
        "0000-01-01",
        "now",
        " ",
    ]
    valid = {
        " 2026-03-02 ": parse_timestamp("00:00"),
        "2026-03-29T02:30": parse_timestamp("2026-03-29 02:30"),
        "2026-03-02 14:30:05.1234567": parse_timestamp("14:30:05.123456"),
    }
    check(attributes.parse_timestamp("x"), valid | dict.fromkeys(invalid))


def test_get_translation_keeps_empty_string_unless_skip_empty(check):
    both = '{"2": "", "cs": "Sklad"}'
    fallback_only = '{"2": null, "cs": "Sklad"}'
    check(
        text.get_translation("x", ["2", "cs"]),
        {both: "", fallback_only: "Sklad", "{}": None},
    )
    check(text.get_translation("x", ["2", "cs"], skip_empty=True), {both: "Sklad"})


def test_trim_to_null_removes_only_spaces(check):
    check(text.trim_to_null("x"), {" A\t ": "A\t", "  ": None, "": None})


def test_contains_any_ignores_case_but_not_accents(check):
    check(
        text.contains_any("x", ["Výroba", "50%"]),
        {"PŘEDVÝROBA": True, "Vyroba": False, "500": False, None: None},
    )


def test_build_entity_url_is_null_for_null_key(check):
    url = text.build_entity_url("https://erp.example/ui/", "batch", "x")
    check(url, {7: "https://erp.example/ui/batch/7", None: None}, "bigint")


def test_concat_sorted_distinct_sorts_numerically(spark):
    df = spark.createDataFrame([(1, 10), (1, 9), (1, 9), (2, None)], "key int, x int")
    assert dict(df.groupBy("key").agg(text.concat_sorted_distinct("x")).collect()) == {
        1: "9, 10",
        2: None,
    }


def test_is_not_true_matches_false_and_null(check):
    check(is_not_true("x"), {True: False, False: True, None: True}, "boolean")


def test_divide_and_round_avoids_double_rounding(check):
    divisor = F.lit(10_000_000).cast("decimal(36,10)")
    cases = {49_996: "0.00", 50_000: "0.01", -50_000: "-0.01", -49_999: "0.00"}
    check(
        numbers.divide_and_round("x", divisor, 2),
        {Decimal(dividend): Decimal(expected) for dividend, expected in cases.items()},
        "decimal(30,4)",
    )
    check(
        numbers.divide_and_round("x", divisor * 0, 2),
        {Decimal(1): None},
        "decimal(30,4)",
    )


def test_micros_to_units_rounds_half_away_from_zero(check):
    cases = {18_000_000: Decimal("0.01"), 17_999_999: 0, -18_000_000: Decimal("-0.01")}
    check(times.micros_to_units("x", times.HOUR, 2), cases, "bigint")


def test_timestamp_in_session_dst_gap_is_not_shifted(check):
    gap_time = parse_timestamp("2026-03-29 02:30:59.5")
    for expression, expected in [
        (times.format_datetime("x"), "29.03.2026 02:30"),
        (times.format_month("x"), "2026-03"),
        (times.truncate_to_month("x"), date(2026, 3, 1)),
        (times.truncate_to_hour("x"), parse_timestamp("2026-03-29 02:00")),
        (times.elapsed_units(times.truncate_to_day("x"), "x", times.SECOND), 9059),
        (times.from_epoch_micros(times.to_epoch_micros("x")), gap_time),
        (times.timestamp_literal(gap_time), gap_time),
    ]:
        check(expression, {gap_time: expected}, "timestamp_ntz")


def test_in_trailing_days_excludes_start_and_includes_end(check):
    cases = {
        parse_timestamp("2026-03-01 12:00"): False,
        parse_timestamp("2026-03-01 12:00:00.000001"): True,
        parse_timestamp("12:00"): True,
        parse_timestamp("12:00:00.000001"): False,
    }
    check(
        times.in_trailing_days("x", parse_timestamp("12:00"), 1), cases, "timestamp_ntz"
    )
