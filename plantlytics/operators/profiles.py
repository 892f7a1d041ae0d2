"""Column profiling: exact statistics for every column of a table in a single scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlytics.operators.joins import union_all

# These types are compared natively, since casting them to string costs more than counting them.
_PRESERVED_TYPES = ("int", "bigint", "decimal", "date", "timestamp_ntz")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``(column_name, row_count, null_count, distinct_count)`` for each column.

    The table must have a flat schema and may be empty. Distinct counts exclude nulls but include
    empty strings. Counts are pre-aggregated by column and value, so that no single task receives
    all of a column's values.
    """
    unpivoted = _unpivot_columns(df)
    is_null = " AND ".join(
        f"{value_col} IS NULL" for value_col in unpivoted.columns[1:]
    )
    value_counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .selectExpr("*", f"{is_null} AS is_null")
    )
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS place", "0L AS count", "true AS is_null"
    )
    return (
        union_all(value_counts.select(*zero_counts.columns), zero_counts)
        .groupBy(F.lit(df.columns)[F.col("place")].alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(is_null, count, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
        )
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its column index (``place``) and a value column per type."""
    dtypes = [
        dtype if dtype.partition("(")[0] in _PRESERVED_TYPES else "string"
        for _, dtype in df.dtypes
    ]
    typed_nulls = {dtype: F.lit(None).cast(dtype) for dtype in dtypes}
    fields = (
        field
        for index, dtype in enumerate(dtypes)
        for field in (
            F.lit(index),
            *(typed_nulls | {dtype: df[index].cast(dtype)}).values(),
        )
    )
    value_cols = (f"slot_{i}" for i in range(len(typed_nulls)))
    return df.select(F.stack(F.lit(len(dtypes)), *fields).alias("place", *value_cols))
