"""Handlers for manually entered values that a report cannot parse.

Unparseable values are treated as missing. The report also passes a DataFrame of findings to its
``on_unreadable`` callback, which can be one of these handlers or a custom function, such as one
that writes the findings to a table.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlytics.sources.tables import InputError

FindingsHandler = Callable[[DataFrame], None]

logger = logging.getLogger(__name__)


def to_findings(
    invalid_values: DataFrame, table_name: str, expected_type: str
) -> DataFrame:
    """Convert a table's unparseable ``(id, key, value)`` rows to the common findings schema."""
    return invalid_values.select(
        F.lit(table_name).alias("source_table"),
        F.col("id").alias("row_id"),
        F.col("key").alias("attribute"),
        F.col("value").alias("raw_value"),
        F.lit(expected_type).alias("expected"),
    )


def log_findings(findings: DataFrame) -> None:
    """Log a warning with the number of findings and one example, if there are any."""
    if summary := _summarize_findings(findings):
        logger.warning(summary)


def refuse_findings(findings: DataFrame) -> None:
    """Raise ``InputError`` if there are any findings."""
    if summary := _summarize_findings(findings):
        raise InputError(summary)


def ignore_findings(findings: DataFrame) -> None:
    """Ignore the findings, avoiding the extra scan needed to compute them."""


def _summarize_findings(findings: DataFrame) -> str | None:
    count, example = findings.agg(
        F.count("*"), F.min(F.struct(*findings.columns))
    ).first()
    if not count:
        return None
    return (
        f"{count} value(s) in {example.source_table} cannot be read as {example.expected}, "
        f"such as {example.attribute} = {example.raw_value!r} in row {example.row_id}"
    )
