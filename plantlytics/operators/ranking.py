"""Top-N rows and exact quantiles per group."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.functions.columns import ColumnOrName
from plantlytics.operators.running import with_running_aggregates, sum_after, sum_before


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes limits of up to 1,000 into each map task before the shuffle, so a skewed group
    sends only a few rows per task to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. ``order_by`` should break ties between distinct rows."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Return the value at rank ``ceil(quantile * n)`` among each group's n non-null values.

    Spark's built-in ``percentile`` holds all of a group's values in one task's memory. This instead
    counts each distinct value and locates the rank in the cumulative counts.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    ranked = with_running_aggregates(
        counts, keys, [value_col], lower=sum_before("count"), higher=sum_after("count")
    )
    cumulative_count = F.expr("lower + count")
    group_size = F.expr("lower + count + higher")
    return ranked.groupBy(*keys).agg(
        *(
            F.min(
                F.when(
                    cumulative_count >= group_size * Decimal(str(quantile)),
                    F.col(value_col),
                )
            ).alias(name)
            for name, quantile in quantiles.items()
        )
    )
