"""Sales order items, machine details, and links between batches and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.attributes import attribute, attributes, parse_integer
from plantlytics.functions.columns import all_not_null
from plantlytics.functions.text import trim_to_null, non_empty
from plantlytics.plans.quality.findings import to_findings
from plantlytics.sources.tables import Source, read_table

# Sales order attribute keys: machine type (in order of precedence), machine serial number ID,
# manually entered machine number, and production plan number.
MACHINE_TYPE_KEYS = ("MACHINE_TYPE_TEXT", "JIRA_MACHINE_TYPE")
SERIAL_ID_KEY = "SN"
MACHINE_NUMBER_KEY = "MACHINE_NO"
PLAN_NUMBER_KEY = "PLAN_NO"


def order_items(orders: DataFrame) -> DataFrame:
    """Explode orders into one ``(item_id, sales_order_id, deleted)`` row per item."""
    items = orders.selectExpr("id AS sales_order_id", "inline(order_items)")
    return items.filter(all_not_null("id")).selectExpr(
        "id AS item_id", "sales_order_id", "deleted"
    )


def get_active_items(orders: DataFrame) -> DataFrame:
    """Return the order items whose ``deleted`` flag is false."""
    return order_items(orders).filter("NOT deleted")


def join_batches_to_orders(batches: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join batches to their order items to look up ``sales_order_id``."""
    return batches.join(items, F.expr("sales_order_item_id = item_id")).selectExpr(
        "id AS batch_id", "sales_order_id", "goods_id", "created_at"
    )


def get_consuming_orders(batches: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``(batch_id, sales_order_id)`` for each batch's consuming orders that exist."""
    order_refs = batches.selectExpr(
        "id AS batch_id",
        "explode(array_distinct(consuming_sales_order_ids)) AS sales_order_id",
    )
    return order_refs.join(
        orders.selectExpr("id AS sales_order_id"), "sales_order_id", "left_semi"
    )


def batch_serial_numbers(batches: DataFrame) -> DataFrame:
    """Return ``(batch_id, serial_number)`` rows, trimming spaces and dropping blank values."""
    return (
        batches.selectExpr(
            "id AS batch_id", "explode(serial_numbers.serial_number) AS typed"
        )
        .select("batch_id", trim_to_null("typed").alias("serial_number"))
        .filter(all_not_null("serial_number"))
    )


def find_unparseable_serial_ids(orders: DataFrame) -> DataFrame:
    """Return findings for non-empty serial number IDs that cannot be parsed as integers."""
    invalid_values = orders.select(
        "id",
        F.lit(SERIAL_ID_KEY).alias("key"),
        attribute("free_attributes", SERIAL_ID_KEY).alias("value"),
    ).filter((F.col("value") != "") & parse_integer("value").isNull())
    return to_findings(invalid_values, "sales_orders", "INTEGER")


def order_machines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the machine type and serial number for each sales order.

    A serial number referenced by ID takes precedence over the manually entered machine number.
    """
    serials = (
        read_table(spark, source, "batches")
        .select(F.inline("serial_numbers"))
        .selectExpr("id AS serial_id", "serial_number AS registered")
    )
    attrs = attributes(
        "free_attributes", *MACHINE_TYPE_KEYS, SERIAL_ID_KEY, MACHINE_NUMBER_KEY
    )
    return (
        read_table(spark, source, "sales_orders")
        .select(F.col("id").alias("sales_order_id"), attrs.alias("form"))
        .select("sales_order_id", "form.*")
        .withColumn("serial_id", parse_integer(SERIAL_ID_KEY))
        .join(serials, "serial_id", "left")
        .select(
            "sales_order_id",
            F.coalesce(*map(non_empty, MACHINE_TYPE_KEYS)).alias("machine_type"),
            F.coalesce(*map(non_empty, ["registered", MACHINE_NUMBER_KEY])).alias(
                "serial_number"
            ),
        )
    )
