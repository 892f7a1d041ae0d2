"""Stock levels and reversals, computed from the signed quantities of all moves, including reversals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlytics.defaults import AS_OF
from plantlytics.functions.columns import all_not_null
from plantlytics.functions.text import trim_to_null
from plantlytics.functions.times import timestamp_literal, truncate_to_month
from plantlytics.operators.graph import Reachability
from plantlytics.operators.joins import join_lookup
from plantlytics.operators.lineage import checkpoint
from plantlytics.operators.running import with_running_aggregates, sum_before
from plantlytics.operators.sizing import broadcast_if_small
from plantlytics.sources.tables import Source, read_table

_STOCK_POSITION_KEYS = ("stock_id", "goods_id", "position")
_BALANCE_TYPE = "decimal(38,9)"
# Precision is low enough for Spark to add and subtract without reducing the scale.
_EXACT_SUM_TYPE = "decimal(34,9)"


def stock_running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the running balance after each move, per product and per shelf position.

    ``turns_negative`` flags a move that takes the position balance below zero, which indicates
    a receipt or transfer that was booked late or not at all.
    """
    moves = (
        read_table(spark, source, "stock_moves")
        .filter(all_not_null("goods_id", "quantity", "moved_at"))
        .withColumn("position", trim_to_null("position"))
        .select("id", *_STOCK_POSITION_KEYS, "moved_at", "quantity")
    )
    balances = with_running_aggregates(
        moves,
        ["goods_id"],
        ["moved_at", "id"],
        goods_before=sum_before("quantity"),
        shelf_before=sum_before("quantity").within("stock_id", "position"),
    )
    return balances.selectExpr(
        "id",
        "goods_id",
        "moved_at",
        "quantity",
        f"CAST(goods_before + quantity AS {_BALANCE_TYPE}) AS goods_balance",
        f"CAST(shelf_before + quantity AS {_BALANCE_TYPE}) AS position_balance",
        "shelf_before >= 0 AND shelf_before + quantity < 0 AS turns_negative",
    )


def position_stock(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the on-hand stock per shelf position at ``as_of`` and the days since its last move."""
    return (
        read_table(spark, source, "stock_moves")
        .filter("goods_id IS NOT NULL AND quantity <> 0")
        .filter(F.col("moved_at") <= timestamp_literal(as_of))
        .withColumn("position", trim_to_null("position"))
        .groupBy(*_STOCK_POSITION_KEYS)
        .agg(
            F.sum("quantity").cast(_BALANCE_TYPE).alias("on_hand"),
            F.count("*").alias("move_count"),
            F.max("moved_at").alias("last_moved_at"),
        )
        .filter("on_hand <> 0")
        .withColumn(
            "idle_days", F.datediff(F.lit(as_of.date()), F.to_date("last_moved_at"))
        )
    )


def stock_age(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Break down each product's on-hand quantity by receipt month to identify ageing stock.

    Assumes FIFO consumption. Transfers are excluded because they only relocate stock.

    A reversal is netted against the original move, using that move's month and document type.
    This also applies to repeated and chained reversals. A reversal whose chain forms a cycle, or
    that references an unknown move, is treated as a standalone move.
    """
    moves = read_table(spark, source, "stock_moves").filter(
        F.col("moved_at") <= timestamp_literal(as_of)
    )
    monthly_totals = (
        _apply_reversals(moves)
        .filter(
            "goods_id IS NOT NULL AND quantity <> 0 AND NOT document_type <=> 'TRANSFER'"
        )
        .groupBy("goods_id", truncate_to_month("moved_at").alias("month"))
        .agg(
            F.expr("sum(quantity) AS change"),
            F.expr("sum(greatest(quantity, 0))")
            .cast(_EXACT_SUM_TYPE)
            .alias("received"),
        )
    )
    # Window partitions stay small because each product has only one row per month.
    product_window = Window.partitionBy("goods_id")
    on_hand = F.sum("change").over(product_window).cast(_EXACT_SUM_TYPE)
    received_since = (
        F.sum("received")
        .over(product_window.orderBy(F.desc("month")))
        .cast(_EXACT_SUM_TYPE)
    )
    remaining = F.least("received", on_hand - received_since + F.col("received"))
    return monthly_totals.select(
        "goods_id",
        "month",
        F.months_between(truncate_to_month(timestamp_literal(as_of)), "month")
        .cast("int")
        .alias("age_months"),
        remaining.cast(_BALANCE_TYPE).alias("on_hand"),
    ).filter("on_hand > 0")


def reversal_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each reversal against the move it cancels.

    ``other_month`` flags reversals that change the transfer counts of another month.
    """
    moves = read_table(spark, source, "stock_moves")
    reversals = moves.filter("cancelled_stock_move_id IS NOT NULL").selectExpr(
        "id AS reversal_id",
        "cancelled_stock_move_id AS original_id",
        "quantity",
        "moved_at",
    )
    candidates = moves.selectExpr(
        "id AS original_id",
        "struct(quantity, moved_at, cancelled_stock_move_id) AS original",
    )
    originals = (
        reversals.groupBy("original_id")
        .agg(F.min("reversal_id").alias("first_reversal_id"))
        .join(candidates, "original_id")
    )
    residual = F.expr("quantity + original.quantity")
    status = (
        F.when(F.col("original").isNull(), "ORPHAN")
        .when(F.expr("first_reversal_id < reversal_id"), "REPEATED")
        .when(F.col("original.cancelled_stock_move_id").isNotNull(), "CHAINED")
        .when(~residual.eqNullSafe(0), "QUANTITY_MISMATCH")
        .otherwise("OK")
    )
    return join_lookup(reversals, originals, ["original_id"]).select(
        "reversal_id",
        "original_id",
        status.alias("status"),
        residual.cast(_BALANCE_TYPE).alias("residual"),
        (truncate_to_month("moved_at") != truncate_to_month("original.moved_at")).alias(
            "other_month"
        ),
    )


def _apply_reversals(moves: DataFrame) -> DataFrame:
    """Net each reversal's quantity against the original move at the root of its chain."""
    references = moves.selectExpr("id source", "cancelled_stock_move_id node").filter(
        all_not_null("node")
    )
    edges = checkpoint(
        references.join(
            moves.selectExpr("id node", "moved_at", "document_type"), "node"
        )
    )
    roots = edges.join(edges.selectExpr("source AS node"), "node", "left_anti")
    roots = roots.selectExpr("node", "struct(node, moved_at, document_type) AS value")
    nodes = edges.select(F.explode(F.array("source", "node"))).distinct()
    root_lookup = (
        Reachability(edges, nodes)
        .labels(roots.distinct())
        .selectExpr("source id", "value")
    )
    moves = moves.join(broadcast_if_small(root_lookup), "id", "left")
    netted = (
        moves.filter(all_not_null("value"))
        .groupBy("goods_id", "value")
        .agg(F.sum("quantity"))
    )
    netted = netted.select(
        "goods_id", "value.moved_at", "value.document_type", "sum(quantity)"
    )
    standalone = moves.filter("value IS NULL").select(
        "goods_id", "moved_at", "document_type", "quantity"
    )
    return standalone.union(netted)
