"""Referential integrity checks for foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.numbers import or_zero
from plantlytics.operators.joins import join_lookup, union_all
from plantlytics.plans.production.orders import order_items
from plantlytics.sources.tables import Source, read_table

# Join keys used by the reports, as {table: {column: referenced table or code list}}.
FOREIGN_KEYS = {
    "attendance_records": {"person_id": "people"},
    "work_records": {"person_id": "people", "batch_id": "batches", "stage_id": "STAGE"},
    "accounting_moves": {
        "account_id": "ACCOUNT",
        "cost_center_id": "COST_CENTER",
        "accounting_document_id": "accounting_documents",
    },
    "batches": {"goods_id": "goods", "sales_order_item_id": "order_items"},
    "supply_demand_matches": {"demand_id": "order_items"},
    "stock_moves": {"batch_id": "batches", "cancelled_stock_move_id": "stock_moves"},
}
_TARGET_TABLES = ("people", "batches", "goods", "accounting_documents", "stock_moves")


def reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and dangling values of each foreign key that the reports join on.

    These values cause reports to silently drop rows or lose labels. Each table is scanned once for
    all its foreign keys, and the values are deduplicated before the lookup.
    """
    references = union_all(
        *(
            _unpivot_foreign_keys(read_table(spark, source, name), name)
            for name in FOREIGN_KEYS
        ),
        _foreign_key_placeholders(spark),
    )
    key_counts = references.groupBy("reference", "target", "id").agg(
        F.sum("uses").alias("uses")
    )
    target_ids = _read_target_ids(spark, source).withColumn("known", F.lit(True))
    is_dangling = F.expr("id IS NOT NULL AND known IS NULL")
    return (
        join_lookup(key_counts, target_ids, ["target", "id"])
        .groupBy("reference")
        .agg(
            F.sum("uses").alias("row_count"),
            F.sum(F.when(F.col("id").isNull(), F.col("uses"))).alias("null_rows"),
            or_zero(F.sum(F.when(is_dangling, F.col("uses")))).alias("dangling_rows"),
            F.count_if(is_dangling).alias("dangling_ids"),
        )
    )


def _unpivot_foreign_keys(df: DataFrame, table_name: str) -> DataFrame:
    struct_exprs = ", ".join(
        f"struct('{table_name}.{column}' AS reference, '{target}' AS target, {column} AS id)"
        for column, target in FOREIGN_KEYS[table_name].items()
    )
    return df.selectExpr(f"inline(array({struct_exprs}))", "1 AS uses")


def _foreign_key_placeholders(spark: SparkSession) -> DataFrame:
    """Return a zero-count row per foreign key so that empty tables are still reported."""
    names = [
        f"{table}.{column}" for table, keys in FOREIGN_KEYS.items() for column in keys
    ]
    return spark.tvf.explode(F.lit(names)).selectExpr("col AS reference", "0 AS uses")


def _read_target_ids(spark: SparkSession, source: Source) -> DataFrame:
    items = order_items(read_table(spark, source, "sales_orders"))
    return union_all(
        read_table(spark, source, "code_lists").selectExpr("kind AS target", "id"),
        items.selectExpr("'order_items' AS target", "item_id AS id"),
        *(
            read_table(spark, source, name).select(F.lit(name).alias("target"), "id")
            for name in _TARGET_TABLES
        ),
    )
