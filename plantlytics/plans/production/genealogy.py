"""Batch genealogy: consumption, repair and root relationships between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.columns import all_not_null
from plantlytics.functions.numbers import sum_or_zero
from plantlytics.operators.components import connected_components
from plantlytics.operators.graph import (
    Reachability,
    find_representatives,
    shortest_paths,
)
from plantlytics.operators.joins import fan_out_join, join_lookup, union_all
from plantlytics.plans.production.orders import (
    batch_serial_numbers,
    get_consuming_orders,
    get_active_items,
    join_batches_to_orders,
)
from plantlytics.sources.tables import Source, read_table, read_work

MAX_DEPTH = 20
RELATIONS = ["USED", "REPAIRING", "REPAIR_EVIDENCE", "ROOT"]


def build_genealogy_links(batches: DataFrame) -> DataFrame:
    """Build ``(source, node, relation)`` edges in one scan; ``relation`` indexes ``RELATIONS``."""
    related_ids = {
        "USED": F.expr("filter(used_batches, used -> NOT used.deleted).used_batch_id"),
        "REPAIRING": F.array("repairing_batch_id"),
        "REPAIR_EVIDENCE": F.col("repair_batch_ids"),
        "ROOT": F.array("root_batch_id"),
    }
    is_incoming = F.col("relation").isin(
        RELATIONS.index("USED"), RELATIONS.index("REPAIR_EVIDENCE")
    )
    id_arrays = F.array(*(related_ids[relation] for relation in RELATIONS))
    return (
        batches.select("id", F.posexplode(id_arrays).alias("relation", "partners"))
        .select("id", "relation", F.explode("partners").alias("partner"))
        .filter("partner <> id")
        .select(
            F.when(is_incoming, F.col("partner"))
            .otherwise(F.col("id"))
            .alias("source"),
            F.when(is_incoming, F.col("id")).otherwise(F.col("partner")).alias("node"),
            "relation",
        )
    )


def _build_shared_paths(
    batches: DataFrame, batch_ids: DataFrame, max_depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return each batch's ``representative`` and the downstream paths from the representatives.

    Batches with no incoming edges and the same successors share a single traversal.
    """
    links = build_genealogy_links(batches)
    representative_map = find_representatives(
        links, batch_ids, apart=links.select("node")
    )
    start_nodes = representative_map.filter("source = representative").select("source")
    paths = shortest_paths(links, start_nodes, max_depth)
    return representative_map, paths.filter("depth > 0").withColumnRenamed(
        "source", "representative"
    )


def batch_genealogy(
    spark: SparkSession, source: Source, *, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """List the batches reachable from each batch in the genealogy, with the shortest path depth."""
    batches = read_table(spark, source, "batches")
    paths = shortest_paths(
        build_genealogy_links(batches), batches.select("id"), max_depth
    )
    return paths.selectExpr("source AS batch_id", "node AS reached_batch_id", "depth")


def genealogy_paths(
    spark: SparkSession, source: Source, *, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return the shortest path and its relations from each batch to each reachable made-to-order batch.

    These paths are the evidence behind an order attribution. Ties between paths of equal length
    resolve to the lower batch id at the first point where they diverge.
    """
    batches = read_table(spark, source, "batches")
    links = build_genealogy_links(batches).withColumn(
        "route", F.array(F.struct("node", "relation"))
    )
    order_batches = batches.filter(all_not_null("sales_order_item_id"))
    return (
        Reachability(links, batches.select("id"), max_depth, routes=True)
        .labels(order_batches.selectExpr("id AS node", "id AS reached_batch_id"))
        .filter("depth > 0")
        .select(
            F.col("source").alias("batch_id"),
            "reached_batch_id",
            "depth",
            F.concat(F.array("source"), "route.node").alias("path"),
            F.transform("route.relation", lambda index: F.lit(RELATIONS)[index]).alias(
                "relations"
            ),
        )
    )


def batch_rolled_up_labor(
    spark: SparkSession, source: Source, *, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Roll up the booked minutes of each batch and its upstream batches, counting each once."""
    batches = read_table(spark, source, "batches")
    minutes = (
        read_work(spark, source)
        .groupBy(F.col("batch_id").alias("source"))
        .agg(F.sum("worker_minutes").alias("minutes"))
    )
    representative_map, paths = _build_shared_paths(
        batches, batches.select("id"), max_depth
    )
    batch_totals = representative_map.join(minutes, "source", "left").withColumn(
        "batches", F.lit(1)
    )
    representative_totals = batch_totals.groupBy("representative").agg(
        sum_or_zero("minutes").alias("minutes"), F.count("*").alias("batches")
    )
    return (
        union_all(
            batch_totals.selectExpr(
                "source AS node", "0 AS depth", "minutes", "batches"
            ),
            join_lookup(paths, representative_totals, ["representative"]),
        )
        .groupBy(F.col("node").alias("batch_id"))
        .agg(
            sum_or_zero(F.when(F.col("depth") == 0, F.col("minutes"))).alias(
                "own_minutes"
            ),
            F.sum("batches").alias("source_count"),
            sum_or_zero("minutes").alias("total_minutes"),
            (F.min("depth") == 0).alias("is_batch"),
        )
        .filter("is_batch")
        .drop("is_batch")
    )


def material_recall_trace(
    spark: SparkSession, source: Source, *, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Count the batches, serial numbers and orders affected by recalling each purchased batch."""
    batches, orders = (
        read_table(spark, source, name) for name in ("batches", "sales_orders")
    )
    purchased_ids = batches.filter("NOT production_batch").select("id")
    representative_map, paths = _build_shared_paths(batches, purchased_ids, max_depth)
    items = union_all(
        batches.selectExpr("id AS batch_id", "1 AS batches"),
        batch_serial_numbers(batches),
        join_batches_to_orders(batches, get_active_items(orders)).select(
            "batch_id", "sales_order_id"
        ),
        get_consuming_orders(batches, orders),
    ).withColumnRenamed("batch_id", "node")

    def count_affected_items(affected_items: DataFrame, group_key: str) -> DataFrame:
        return (
            affected_items.groupBy(group_key, "serial_number", "sales_order_id")
            .agg(F.sum("batches").alias("batches"), F.max("depth").alias("depth"))
            .groupBy(group_key)
            .agg(
                F.sum("batches").alias("batch_count"),
                F.max("depth").alias("max_depth"),
                F.count("serial_number").alias("serial_count"),
                F.count("sales_order_id").alias("order_count"),
            )
        )

    # Avoid double counting a batch's own serial numbers and orders that also appear downstream.
    item_keys = ["representative", "serial_number", "sales_order_id"]
    downstream_items = fan_out_join(paths, items, ["node"])
    downstream_keys = (
        downstream_items.filter("batches IS NULL").select(*item_keys).distinct()
    )
    direct_items = representative_map.join(items, F.expr("source = node")).withColumn(
        "depth", F.lit(0)
    )
    return (
        union_all(
            count_affected_items(
                join_lookup(direct_items, downstream_keys, item_keys, "left_anti"),
                "source",
            ),
            join_lookup(
                representative_map,
                count_affected_items(downstream_items, "representative"),
                ["representative"],
                "inner",
            ),
        )
        .groupBy(F.col("source").alias("batch_id"))
        .agg(
            F.sum("batch_count").alias("batch_count"),
            F.max("max_depth").alias("max_depth"),
            F.sum("serial_count").alias("serial_count"),
            F.sum("order_count").alias("order_count"),
        )
    )


def batch_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group batches into connected components by consumption, repair and root relationships."""
    batches = read_table(spark, source, "batches")
    batch_ids = batches.select("id")
    links = (
        build_genealogy_links(batches)
        .join(batch_ids.toDF("source"), "source", "left_semi")
        .join(batch_ids.toDF("node"), "node", "left_semi")
    )
    return batch_ids.join(
        connected_components(links), F.expr("id = node"), "left"
    ).selectExpr(
        "id AS batch_id",
        "coalesce(component, id) AS family_id",
        "coalesce(size, 1) AS family_size",
    )
