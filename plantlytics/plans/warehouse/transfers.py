"""Stock transfers between shelf positions.

The ERP records only individual moves into or out of a position. A transfer is a group of moves on
one document that removes goods from one position and adds the same quantity to another.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlytics.defaults import YEAR
from plantlytics.functions.text import trim_to_null
from plantlytics.functions.times import in_period, format_month
from plantlytics.operators.joins import fan_out_join, join_lookup
from plantlytics.operators.lineage import checkpoint
from plantlytics.operators.sizing import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    is_estimated_small,
)
from plantlytics.sources.tables import Source, read_table

PERIOD_START = date(YEAR - 1, 1, 1)
PERIOD_END = date(YEAR + 1, 1, 1)
TOLERANCE = Decimal("0.000001")
YEAR_TOTAL = "YEAR_TOTAL"

TRANSFER_GROUP_KEYS = (
    "stock_document_id",
    "stock_id",
    "goods_id",
    "batch_id",
    "reserving_batch_id",
)


def is_transfer_move(start: date, end: date) -> Column:
    """Return a row-level predicate for moves that can be part of a transfer in the period."""
    return (
        F.expr(
            """document_type = 'TRANSFER' AND stock_document_id IS NOT NULL AND quantity <> 0
            AND cancelled_stock_move_id IS NULL
            AND (cancelled_quantity IS NULL OR cancelled_quantity = 0)"""
        )
        & trim_to_null("position").isNotNull()
        & in_period("moved_at", start, end)
    )


def get_cancelled_ids(moves: DataFrame) -> DataFrame:
    """Return the distinct move IDs referenced by reversals of any type or date."""
    reversals = moves.filter("cancelled_stock_move_id IS NOT NULL")
    return reversals.selectExpr("cancelled_stock_move_id AS id").distinct()


def get_active_transfer_moves(
    moves: DataFrame, cancelled_ids: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the transfer moves that are not in ``cancelled_ids``, with trimmed positions."""
    return (
        moves.filter(is_transfer_move(start, end))
        .select(
            "id",
            *TRANSFER_GROUP_KEYS,
            F.trim("position").alias("position"),
            "quantity",
            "moved_at",
        )
        .join(cancelled_ids, "id", "left_anti")
    )


def find_balanced_groups(
    active_moves: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return the groups of active moves that form complete transfers, dated by their first move."""
    # Comparing min and max detects multiple positions without the extra shuffle of a distinct count.
    has_multiple_positions = F.min("position") != F.max("position")
    groups = _aggregate_transfer_groups(active_moves, has_multiple_positions, tolerance)
    return groups.filter("verdict = 'BALANCED'").drop("net_quantity", "verdict")


def aggregate_by_month_and_year(
    df: DataFrame, time_column: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by each month present in the data, adding a ``YEAR_TOTAL`` row per year."""
    with_periods = df.withColumns(
        {"year": F.year(time_column), "_month": format_month(time_column)}
    )
    label = F.when(F.grouping("_month") == 1, YEAR_TOTAL).otherwise(F.col("_month"))
    return (
        with_periods.groupingSets([["year", "_month"], ["year"]], "year", "_month")
        .agg(label.alias("month"), *aggregates)
        .drop("_month")
    )


def count_transfers(groups: DataFrame) -> DataFrame:
    """Count outgoing moves, distinct documents and items (groups) by month and year."""
    return aggregate_by_month_and_year(
        groups,
        "first_moved_at",
        F.sum("outgoing_moves").alias("outgoing_moves"),
        F.count_distinct("stock_document_id").alias("documents"),
        F.count("*").alias("items"),
    )


def effective_stock_moves(
    spark: SparkSession,
    source: Source,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Return the active transfer moves from ``start`` (inclusive) to ``end`` (exclusive).

    Excludes reversals, reversed moves, partially cancelled moves, and moves without a
    quantity or a position.
    """
    moves = read_table(spark, source, "stock_moves")
    cancelled_ids = get_cancelled_ids(moves)
    if not is_estimated_small(moves, MAX_BROADCAST_ROWS):
        cancelled_ids = broadcast_if_small(cancelled_ids)
    return get_active_transfer_moves(moves, cancelled_ids, start, end)


def transfer_groups(
    spark: SparkSession,
    source: Source,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Group the active moves and label each group as balanced or with the check it fails."""
    position_count = F.count_distinct("position")
    active_moves = effective_stock_moves(spark, source, start=start, end=end)
    return _aggregate_transfer_groups(
        active_moves,
        position_count > 1,
        tolerance,
        position_count.alias("position_count"),
    )


def balanced_transfers(
    spark: SparkSession,
    source: Source,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """List the complete transfers: the items behind the counts of ``position_transfers``."""
    return find_balanced_groups(
        effective_stock_moves(spark, source, start=start, end=end), tolerance
    )


def position_transfers(
    spark: SparkSession,
    source: Source,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Count the transfers between shelf positions by month, with a total after each year.

    A document that spans multiple months is counted in each, but only once in the yearly total.
    """
    groups = balanced_transfers(
        spark, source, start=start, end=end, tolerance=tolerance
    )
    return count_transfers(groups).orderBy("year", "month")


def position_flows(
    spark: SparkSession,
    source: Source,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Count the transfers and return transfers for each route between two positions.

    High counts in both directions indicate stock being moved back and forth. Moves are deduplicated
    by position and direction before the join, so a transfer is counted once per route.
    """
    active_moves = checkpoint(
        effective_stock_moves(spark, source, start=start, end=end).drop("id")
    )
    endpoints = checkpoint(
        join_lookup(
            active_moves,
            find_balanced_groups(active_moves, tolerance),
            TRANSFER_GROUP_KEYS,
            "left_semi",
        )
        .select(
            F.struct(*TRANSFER_GROUP_KEYS).alias("transfer"),
            "position",
            F.expr("quantity < 0 AS outgoing"),
        )
        .distinct()
    )
    routes = fan_out_join(
        endpoints.filter("outgoing").selectExpr(
            "transfer", "position AS from_position"
        ),
        endpoints.filter("NOT outgoing").selectExpr(
            "transfer", "position AS to_position"
        ),
        ["transfer"],
    ).filter("from_position <> to_position")
    route_keys = ("from_position", "to_position")
    flows = routes.groupBy("transfer.stock_id", *route_keys).agg(
        F.count("*").alias("transfers"),
        F.count_distinct("transfer.goods_id").alias("goods_count"),
    )
    position_pair_window = Window.partitionBy(
        "stock_id", F.least(*route_keys), F.greatest(*route_keys)
    )
    return flows.withColumn(
        "return_transfers",
        F.sum("transfers").over(position_pair_window) - F.col("transfers"),
    )


def _aggregate_transfer_groups(
    active_moves: DataFrame,
    has_multiple_positions: Column,
    tolerance: Decimal,
    *extra_aggregates: Column,
) -> DataFrame:
    outgoing_count = F.expr("count_if(quantity < 0)")
    incoming_count = F.expr("count_if(quantity > 0)")
    net_quantity = F.sum("quantity").cast("decimal(38,9)")
    status = (
        F.when(outgoing_count == 0, "NO_OUTGOING")
        .when(incoming_count == 0, "NO_INCOMING")
        .when(~has_multiple_positions, "SAME_POSITION")
        .when(F.abs(net_quantity) >= tolerance, "UNBALANCED")
        .otherwise("BALANCED")
    )
    return active_moves.groupBy(*TRANSFER_GROUP_KEYS).agg(
        F.min("moved_at").alias("first_moved_at"),
        outgoing_count.alias("outgoing_moves"),
        incoming_count.alias("incoming_moves"),
        *extra_aggregates,
        net_quantity.alias("net_quantity"),
        status.alias("verdict"),
    )
