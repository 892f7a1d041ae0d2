"""Approximate transfer statistics using sketches that can be merged across tasks and months."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.times import truncate_to_month
from plantlytics.plans.warehouse.transfers import (
    PERIOD_END,
    PERIOD_START,
    aggregate_by_month_and_year,
    effective_stock_moves,
)
from plantlytics.sources.folders import Folder, store_version
from plantlytics.sources.tables import Location, Source, read_table

# 2^14 registers take at most 16 kB and give a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch that tracks k items has a count error of at most 3.5 / k of all rows.
_SKETCH_ERROR_FACTOR = 3.5


def build_monthly_sketches(effective_moves: DataFrame) -> DataFrame:
    """Count moves and build HyperLogLog sketches of their documents and goods for each month."""
    return effective_moves.groupBy(
        truncate_to_month("moved_at").alias("month_start")
    ).agg(
        F.count("*").alias("move_count"),
        F.hll_sketch_agg("stock_document_id", _REGISTER_BITS).alias("documents"),
        F.hll_sketch_agg("goods_id", _REGISTER_BITS).alias("goods"),
    )


def estimate_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts by month and year. Values in multiple sketches are counted once."""
    return aggregate_by_month_and_year(
        sketches,
        "month_start",
        F.sum("move_count").alias("move_count"),
        F.hll_sketch_estimate(F.hll_union_agg("documents")).alias("documents"),
        F.hll_sketch_estimate(F.hll_union_agg("goods")).alias("goods_count"),
    )


def approx_transfer_documents(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Estimate the number of distinct transfer documents and goods per month and year.

    Monthly sketches are stored in ``folder`` and merged by year without rescanning the moves.
    """
    sketches = build_monthly_sketches(
        effective_stock_moves(spark, source, start=start, end=end)
    )
    stored = store_version(
        sketches, Folder.given_or_new(spark, folder, "transfer-summaries")
    )
    return estimate_from_sketches(stored)


def frequent_moved_goods(
    spark: SparkSession,
    source: Source,
    *,
    min_share: float = 0.005,
    error: float = 0.0005,
) -> DataFrame:
    """Find the goods that account for at least ``min_share`` of a stock's transfer moves.

    The count error is at most ``error`` times the stock's total moves. There are no false
    negatives, but goods with a share up to ``2 * error`` below ``min_share`` may be included.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be positive and less than half of min_share")
    share_threshold = min_share - error
    top_k = math.ceil(1 / (share_threshold - error))
    max_items_tracked = max(top_k, math.ceil(_SKETCH_ERROR_FACTOR / error))
    return (
        read_table(spark, source, "stock_moves")
        .filter(
            "document_type = 'TRANSFER' AND stock_id IS NOT NULL AND goods_id IS NOT NULL"
        )
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("total_moves"),
            F.expr(f"approx_top_k(goods_id, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
        .select("stock_id", "total_moves", F.inline("frequent"))
        .filter(F.col("count") >= F.col("total_moves") * share_threshold)
        .selectExpr(
            "stock_id", "item AS goods_id", "total_moves", "count AS estimated_moves"
        )
    )
