"""Trace batches through the planner's supply-demand matches.

There are two graph traversals. The *supply closure* follows only matches for actual batches and
continues past demands. The *planning walk* also follows planned supplies, but stops at the
first demand.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import BASE_URL
from plantlytics.functions.attributes import attribute
from plantlytics.functions.text import (
    build_entity_url,
    trim_to_null,
    concat_sorted_distinct,
)
from plantlytics.operators.graph import (
    Reachability,
    min_depth_per_key,
    shortest_paths_from_edges,
)
from plantlytics.operators.joins import fan_out_join, join_lookup, union_all
from plantlytics.operators.lineage import checkpoint, checkpoint_with_metrics
from plantlytics.plans.production.orders import (
    MACHINE_NUMBER_KEY,
    batch_serial_numbers,
    get_consuming_orders,
    order_items,
    join_batches_to_orders,
)
from plantlytics.sources.tables import Source, read_table

MAX_PLAN_DEPTH = 30


def build_supply_reach(matches: DataFrame, batch_ids: DataFrame) -> Reachability:
    """Build the transitive closure of each batch's downstream supplies, including the batch."""
    edges = matches.filter("is_batch").selectExpr(
        "used_supply_id source", "using_supply_id node"
    )
    return Reachability(edges, batch_ids)


class SupplyTrace:
    """Resolves batches to sales orders and machines using their supply closure.

    ``orders`` holds ``(batch_id, sales_order_id, link_source)``. Planned links take precedence: a
    batch falls back to the orders referenced by batches in its closure only if it has none.
    """

    def __init__(self, spark: SparkSession, source: Source, batch_ids: DataFrame):
        self._batch_ids = batch_ids.toDF("batch_id")
        self._batches = read_table(spark, source, "batches")
        self._sales_orders = read_table(spark, source, "sales_orders")
        matches = read_table(spark, source, "supply_demand_matches")
        self._reach = build_supply_reach(matches, batch_ids)

        items = order_items(self._sales_orders)
        terminal_matches = matches.filter("is_batch AND using_supply_id IS NULL")
        demands = terminal_matches.join(items, F.expr("demand_id = item_id"))
        demands = demands.selectExpr(
            "used_supply_id AS node", "sales_order_id"
        ).distinct()
        planned_orders = checkpoint(self._reach.labels(demands))
        direct_orders = union_all(
            join_batches_to_orders(self._batches, items),
            get_consuming_orders(self._batches, self._sales_orders),
        ).selectExpr("batch_id AS node", "sales_order_id")
        unplanned = batch_ids.toDF("source").join(planned_orders, "source", "left_anti")
        self.orders = union_all(
            planned_orders.withColumn("link_source", F.lit("PLANNED")),
            self._reach.labels(direct_orders, unplanned).withColumn(
                "link_source", F.lit("DIRECT")
            ),
        ).selectExpr("source AS batch_id", "sales_order_id", "link_source")

    def summary(self, base_url: str) -> DataFrame:
        """Return one row per batch with its orders and serial numbers as sorted lists."""
        machine_numbers = self._sales_orders.select(
            F.col("id").alias("sales_order_id"),
            trim_to_null(attribute("free_attributes", MACHINE_NUMBER_KEY)).alias(
                "serial_number"
            ),
        )
        serials = batch_serial_numbers(self._batches).withColumnRenamed(
            "batch_id", "node"
        )
        # Each list becomes a single output value. Only distinct entries are collected, so the
        # aggregation state for a batch is bounded by its output row.
        entries = union_all(
            self._batch_ids,
            self.orders.drop("link_source").join(machine_numbers, "sales_order_id"),
            self._reach.labels(serials).selectExpr(
                "source AS batch_id", "serial_number"
            ),
        )
        order_count = F.count("sales_order_id")
        single_order_id = F.when(order_count == 1, F.min("sales_order_id"))
        return entries.groupBy("batch_id").agg(
            order_count.alias("order_count"),
            concat_sorted_distinct("sales_order_id").alias("sales_orders"),
            build_entity_url(base_url, "sales-order", single_order_id).alias(
                "sales_order_url"
            ),
            concat_sorted_distinct("serial_number").alias("serial_numbers"),
        )


def trace_plan_evidence(
    matches: DataFrame, batch_ids: DataFrame, evidence: DataFrame, max_depth: int
) -> DataFrame:
    """Return the ``evidence`` reachable from each batch through matches that have no demand.

    The input and output schemas match ``Reachability.labels``, except that ``evidence`` also has
    ``is_batch``. That flag must be true only for the first match in a path, or for evidence on
    the start node itself. Paths never revisit their start node.
    """
    start_nodes = batch_ids.toDF("source")
    labels = evidence.drop("is_batch")
    value_col = "value" if "value" in labels.columns else None
    keys = [
        "source",
        *(name for name in labels.columns if name not in ("node", "value")),
    ]
    edges = checkpoint(
        matches.filter("demand_id IS NULL AND used_supply_id <> using_supply_id")
        .groupBy(
            F.col("used_supply_id").alias("source"),
            F.col("using_supply_id").alias("node"),
        )
        .agg(F.expr("bool_or(is_batch <=> true) AS is_batch"))
    )
    first_hops = (
        edges.filter("is_batch")
        .join(start_nodes, "source", "left_semi")
        .drop("is_batch")
    )
    endpoints = first_hops.select(F.explode(F.array("source", "node"))).distinct()
    reach = Reachability(edges, endpoints, max_depth)
    unconstrained = checkpoint(reach.labels(labels))

    start_labels = (
        evidence.filter("is_batch").drop("is_batch").withColumnRenamed("node", "source")
    )
    start_labels = start_labels.join(start_nodes, "source", "left_semi").withColumn(
        "depth", F.lit(0)
    )
    # With a value column there is one row per node, so the join cannot fan out.
    join_fn = DataFrame.join if value_col else fan_out_join
    downstream = join_fn(
        first_hops, unconstrained.withColumnRenamed("source", "node"), ["node"]
    )
    downstream = downstream.withColumn("depth", F.col("depth") + 1).filter(
        F.col("depth") <= max_depth
    )

    # Revisiting the start node only matters if it lets a path bypass the initial is_batch filter.
    # Such a path is at least two edges longer than the unconstrained one and starts on a cycle.
    # The few start nodes that meet both conditions are recomputed with a breadth-first search.
    may_revisit_start = F.expr("depth >= free_depth + 2")
    shortest = min_depth_per_key(union_all(start_labels, downstream), keys, value_col)
    join_keys = shortest.drop("depth").columns
    candidates, metrics = checkpoint_with_metrics(
        join_lookup(
            shortest, unconstrained.withColumnRenamed("depth", "free_depth"), join_keys
        ),
        doubtful=F.count_if(may_revisit_start),
    )
    if metrics["doubtful"]:
        flagged = candidates.filter(may_revisit_start).selectExpr(
            "source AS node", "source AS start"
        )
        return_paths = reach.labels(flagged.distinct()).selectExpr(
            "start source", "source node"
        )
        on_cycle = first_hops.join(
            return_paths, ["source", "node"], "left_semi"
        ).select("source")
        to_recompute, metrics = checkpoint_with_metrics(on_cycle, doubtful=F.count("*"))
    if not metrics["doubtful"]:
        return candidates.drop("free_depth")
    paths = shortest_paths_from_edges(
        first_hops.join(to_recompute, "source", "left_semi"), edges, max_depth
    )
    verified = candidates.join(to_recompute, "source", "left_anti")
    return min_depth_per_key(
        union_all(verified, start_labels, join_fn(paths, labels, ["node"])),
        keys,
        value_col,
    )


def get_supply_demands(matches: DataFrame) -> DataFrame:
    """Return ``(node, demand_id, is_batch)`` per supply-demand pair, flagging any batch match."""
    return (
        matches.filter("demand_id IS NOT NULL")
        .groupBy(F.col("used_supply_id").alias("node"), "demand_id")
        .agg(F.expr("bool_or(is_batch <=> true) AS is_batch"))
    )


def supply_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Find all supplies directly or transitively downstream of each production batch."""
    matches = read_table(spark, source, "supply_demand_matches")
    paths = build_supply_reach(matches, _production_batch_ids(spark, source)).paths()
    return paths.selectExpr("source AS batch_id", "node AS supply_id")


def linked_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Link production batches to sales orders via the plan, falling back to direct references."""
    return SupplyTrace(spark, source, _production_batch_ids(spark, source)).orders


def batch_order_summary(
    spark: SparkSession, source: Source, *, base_url: str = BASE_URL
) -> DataFrame:
    """List the sales orders and machine serial numbers for each production batch."""
    return SupplyTrace(spark, source, _production_batch_ids(spark, source)).summary(
        base_url
    )


def planning_walk(
    spark: SparkSession, source: Source, *, max_depth: int = MAX_PLAN_DEPTH
) -> DataFrame:
    """Trace each batch through the planned supply chain to the demands it fulfills."""
    matches = read_table(spark, source, "supply_demand_matches")
    batch_ids = read_table(spark, source, "batches").select("id")
    evidence = get_supply_demands(matches).withColumn("supply_id", F.col("node"))
    fulfilled_demands = trace_plan_evidence(matches, batch_ids, evidence, max_depth)
    return fulfilled_demands.selectExpr(
        "source AS batch_id", "supply_id", "demand_id", "depth"
    )


def _production_batch_ids(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "batches").filter("production_batch").select("id")
