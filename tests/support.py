"""Test helpers for comparing query results and building small input tables."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantlytics.operators.sizing import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    MAX_JOIN_FANOUT,
)
from plantlytics.sources.schemas import SCHEMAS, to_ddl

# Treat nearly every key as skewed, disable broadcast joins, and use a time zone with DST.
STRESS_SETTINGS = {
    MAX_BROADCAST_ROWS.setting: 0,
    MAX_GROUP_ROWS.setting: 3,
    MAX_JOIN_FANOUT.setting: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "Europe/Prague",
}

_SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


class QueryResult(NamedTuple):
    """Collected rows with their column names and types."""

    columns: list[tuple[str, str]]
    rows: list[tuple]


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the directory of the shared sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_duckdb_query(source_dir: str, query: str) -> QueryResult:
    """Run a DuckDB query against the Parquet tables in a source directory."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        cursor = connection.execute(query)
        types = [(name, str(sql_type)) for name, sql_type, *_ in cursor.description]
        columns = [
            (name, _SQL_TYPES.get(sql_type, sql_type.lower()))
            for name, sql_type in types
        ]
        return QueryResult(columns, _make_hashable(cursor.fetchall()))


def collect_result(df: DataFrame) -> QueryResult:
    """Collect a DataFrame into a QueryResult, preserving row order."""
    return QueryResult(df.dtypes, _make_hashable(df.collect()))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sorted(
        collect_result(df.select(*columns or "*")).rows, key=_nulls_first_sort_key
    )


def get_column_values(row: Row, columns: str) -> tuple:
    """Return the row's values for a space-separated list of column names."""
    return tuple(row[name] for name in columns.split())


def collect_by_key(df: DataFrame, key: str) -> dict[Any, Row]:
    """Collect rows into a dict by key column, preserving order. Keys must be unique."""
    rows = df.collect()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def assert_results_equal(actual: QueryResult, expected: QueryResult) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    assert actual.columns == expected.columns
    extra, missing = (
        sorted((Counter(left) - Counter(right)).elements(), key=_non_float_sort_key)
        for left, right in ((actual.rows, expected.rows), (expected.rows, actual.rows))
    )
    assert len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    ), f"{len(extra)} unexpected rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"


def write_tables(
    source_dir: Path, tables: Mapping[str, Sequence[Mapping[str, Any]]]
) -> str:
    """Write all source tables. Omitted tables are empty and omitted columns are null."""
    for name in SCHEMAS:
        write_parquet_file(source_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(source_dir)


def write_parquet_file(
    path: Path, table: str, rows: Iterable[Mapping[str, Any]]
) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[table])))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def create_session_with_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> SparkSession:
    """Create a new session in the same Spark application with its own configuration."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp. A time-only value like ``14:30`` defaults to Monday, 2 March 2026."""
    return datetime.fromisoformat(text if "-" in text else f"2026-03-02 {text}")


def assign_ids(
    rows: Iterable[Mapping[str, Any]], first: int = 1
) -> list[dict[str, Any]]:
    """Return the rows with sequential IDs, preserving any existing IDs."""
    return [{"id": row_id, **row} for row_id, row in enumerate(rows, first)]


def serialize_json(
    attributes: Mapping[str, Any] | None = None, **overrides: Any
) -> str:
    """Serialize attributes to a JSON string as stored in the source tables."""
    return json.dumps({**(attributes or {}), **overrides}, ensure_ascii=False)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan after an action on this DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()


def _make_hashable(rows: Iterable[Sequence]) -> list[tuple]:
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows]


def _nulls_first_sort_key(row: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _non_float_sort_key(row: tuple) -> list[tuple]:
    return _nulls_first_sort_key(
        None if isinstance(value, float) else value for value in row
    )


def _rows_approx_equal(one: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(one, other)
    )
