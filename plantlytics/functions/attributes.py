"""Parsers for JSON attribute columns and their manually entered values.

Attributes are extracted as strings, and numbers keep their original formatting. The result is null
if the key is missing, its value is null, or the column is not a JSON object. The ``parse_*``
functions return null for malformed input, so a typo never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantlytics.functions.columns import ColumnOrName, as_column

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Match a JSON object or array up to this nesting depth.
_MAX_NESTING_DEPTH = 16
_JSON_NESTED = (
    rf'[\[{{](?:{_JSON_STRING}|[^"\[\]{{}}]++|' * _MAX_NESTING_DEPTH
    + "(?!)"
    + r")*+[\]}]" * _MAX_NESTING_DEPTH
)
_UP_TO_NEXT_NUMBER = rf'\G(?:\A\s*+\{{)?+(?:{_JSON_STRING}|[^":\[{{]++|:(?!\s*+[-\d])|{_JSON_NESTED}|[\[{{])*+:\s*+'

_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"
_TIMESTAMP = r"(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?"


def _quote_json_numbers(json: ColumnOrName) -> Column:
    """Quote top-level numbers so that Spark does not reformat 12345678.90 as 1.23456789E7.

    Most documents contain no numbers, so a much simpler regex checks for them first.
    """
    quoted = F.regexp_replace(json, f"({_UP_TO_NEXT_NUMBER})({_JSON_NUMBER})", '$1"$2"')
    return F.when(as_column(json).rlike(r":\s*+[-\d]"), quoted).otherwise(
        as_column(json)
    )


def attributes(json: ColumnOrName, *keys: str) -> Column:
    """Extract ``keys`` into a struct of strings, parsing the JSON only once."""
    schema = ", ".join(f"`{key}` string" for key in keys)
    return F.from_json(_quote_json_numbers(json), schema, STRICT_JSON)


def attribute(json: ColumnOrName, key: str) -> Column:
    """Extract the value of ``key`` as a string."""
    return attributes(json, key)[key]


def parse_attribute_map(json: ColumnOrName) -> Column:
    """Parse all attributes into a string map, for JSON objects with dynamic keys."""
    return F.from_json(_quote_json_numbers(json), "map<string, string>", STRICT_JSON)


def extract_string_elements(json: ColumnOrName, key: str) -> Column:
    """Extract distinct strings from the array at ``key``, ignoring numbers and nested values."""
    elements = F.from_json(json, f"`{key}` array<variant>", STRICT_JSON)[key]
    strings = F.filter(
        elements, lambda element: F.schema_of_variant(element) == "STRING"
    )
    return F.array_distinct(
        F.transform(strings, lambda element: element.cast("string"))
    )


def _extract_trimmed_match(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract(text, rf"\A *+({pattern}) *+\z", 1)


def is_number(text: ColumnOrName) -> Column:
    """Check whether space-trimmed text is numeric (optional sign, decimal point and exponent)."""
    return _extract_trimmed_match(text, _NUMBER) != ""


def parse_number(text: ColumnOrName) -> Column:
    """Parse space-trimmed text as ``decimal(36,10)``; magnitudes of 10^26 or more yield null.

    Longer fractions are truncated to nine places, with a sticky 1 in the tenth marking a nonzero
    remainder. The result therefore behaves like the exact value when compared with amounts of up
    to nine places or rounded to fewer.
    """
    number = _extract_trimmed_match(text, _NUMBER)
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, r"^([+-]?)(\d*)\.?(\d*)[eE]?(.*)", group)
        for group in (1, 2, 3, 4)
    )
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0))
    max_digits = F.greatest(F.length(integer_part) + shift + 9, F.lit(0)).try_cast(
        "int"
    )
    digits = F.concat(integer_part, fraction)
    truncated = F.concat(sign, F.left(digits, max_digits), F.lit("1e-10"))
    needs_truncation = F.length(F.rtrim(digits, F.lit("0"))) > max_digits
    return (
        F.when(needs_truncation, truncated).otherwise(number).try_cast("decimal(36,10)")
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse space-trimmed digits with an optional sign as ``bigint``; overflow yields null."""
    return _extract_trimmed_match(text, _INTEGER).try_cast("bigint")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid, space-trimmed date with an optional time after ``T`` or a space (no zone)."""
    return _extract_trimmed_match(text, _TIMESTAMP).try_cast("timestamp_ntz")
