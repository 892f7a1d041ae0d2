"""Attribute batches to sales orders.

Few batches reference an order directly, so it is inferred from this evidence, in priority order:

1. The batch was made for an order item.
2. A downstream batch in its genealogy was made for an order item.
3. An order consumes the batch or a downstream batch.
4. The supply plan links the batch to an order item.
5. Its product or an ancestor assembly lists the order's plan number.
6. A made-to-order batch of its product or an ancestor assembly was created around the same time.

The first four are traced, the last two are estimates.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.attributes import attribute, extract_string_elements
from plantlytics.functions.columns import all_not_null
from plantlytics.functions.times import (
    DAY,
    MICROSECOND,
    micros_to_units,
    to_epoch_micros,
)
from plantlytics.operators.graph import Reachability, find_representatives
from plantlytics.operators.joins import fan_out_join, join_lookup, union_all
from plantlytics.operators.lineage import checkpoint, run_concurrently
from plantlytics.operators.ranking import first_per_group
from plantlytics.operators.temporal import (
    find_nearest_linked_events,
    find_unresolved_sources,
)
from plantlytics.plans.production import genealogy, structure, supply
from plantlytics.plans.production.orders import (
    PLAN_NUMBER_KEY,
    get_consuming_orders,
    get_active_items,
    join_batches_to_orders,
)
from plantlytics.sources.tables import Source, read_table

OWN_ITEM, REACHED_ITEM, CONSUMED, PLANNED, PLAN_NUMBER, NEAREST_BATCH = range(1, 7)
ASSIGNMENT_TYPES = {
    OWN_ITEM: "DIRECT",
    REACHED_ITEM: "PRODUCTION_CHAIN",
    CONSUMED: "PRODUCTION_CHAIN",
    PLANNED: "PLANNING",
    PLAN_NUMBER: "BOM_PLAN",
    NEAREST_BATCH: "BOM_TIME_ESTIMATE",
}

# Key of the product attribute that lists its plan numbers.
PLANS_KEY = "PLAN"


@dataclass(frozen=True)
class SearchLimits:
    """Maximum traversal depths and time difference between a batch and its evidence."""

    genealogy_depth: int = genealogy.MAX_DEPTH
    plan_depth: int = supply.MAX_PLAN_DEPTH
    structure_depth: int = structure.MAX_DEPTH
    time_distance: timedelta = timedelta(days=180)


STANDARD_LIMITS = SearchLimits()


class _SearchInputs(NamedTuple):
    """Per-product inputs for estimating orders with ``find_nearest_linked_events``.

    Products with the same parents share the same candidates, so only their representative in
    ``peers`` has rows in ``links``.
    """

    peers: DataFrame
    links: DataFrame
    events: DataFrame


class Attribution:
    """Find candidate sales orders for the given batches, or for all if ``batch_ids`` is None.

    Candidates have the schema ``(batch_id, sales_order_id, priority, linked_batch_id, depth,
    distance)``. The distance is in microseconds, and 0 for traced orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        limits: SearchLimits = STANDARD_LIMITS,
        batch_ids: DataFrame | None = None,
    ):
        self._spark = spark
        self._source = source
        self._limits = limits
        self._subjects = self._table("batches").select(
            "id",
            F.col("goods_id").alias("source"),
            to_epoch_micros("created_at").alias("time"),
        )
        if batch_ids is not None:
            selected_batches = self._subjects.join(
                batch_ids.toDF("id"), "id", "left_semi"
            )
            self._subjects = checkpoint(selected_batches)

    def by_genealogy(self, strongest_only: bool = False) -> DataFrame:
        """Return candidates traced through the batch genealogy (priorities 1 to 3).

        With ``strongest_only``, keep only the best made-to-order batch and the best consuming
        order, so each batch has at most two rows regardless of genealogy fan-out.
        """
        batches = self._table("batches")
        orders = self._table("sales_orders")
        evidence = union_all(
            join_batches_to_orders(batches, get_active_items(orders)).withColumn(
                "is_item", F.lit(True)
            ),
            get_consuming_orders(batches, orders).withColumn("is_item", F.lit(False)),
        ).selectExpr(
            "batch_id AS node",
            "is_item",
            "sales_order_id",
            "batch_id AS linked_batch_id",
        )
        links = genealogy.build_genealogy_links(batches)
        start_nodes = self._subjects.select("id")
        traced_evidence = Reachability(
            links, start_nodes, self._limits.genealogy_depth
        ).labels(
            _best_evidence_per_node(evidence, "is_item") if strongest_only else evidence
        )
        priority = (
            F.when(~F.col("is_item"), CONSUMED)
            .when(F.col("depth") == 0, OWN_ITEM)
            .otherwise(REACHED_ITEM)
        )
        return _to_traced_candidates(traced_evidence, priority)

    def by_plan(self, strongest_only: bool = False) -> DataFrame:
        """Return priority 4 candidates. Planned supplies (negative ids) have no linked batch."""
        matches = self._table("supply_demand_matches")
        evidence = (
            supply.get_supply_demands(matches)
            .join(
                get_active_items(self._table("sales_orders")),
                F.expr("demand_id = item_id"),
            )
            .select("node", "is_batch", "sales_order_id")
            .withColumn("linked_batch_id", F.when(F.col("node") > 0, F.col("node")))
        )
        evidence = (
            _best_evidence_per_node(evidence, "is_batch")
            if strongest_only
            else evidence.distinct()
        )
        start_nodes = self._subjects.select("id")
        traced_evidence = supply.trace_plan_evidence(
            matches, start_nodes, evidence, self._limits.plan_depth
        )
        return _to_traced_candidates(traced_evidence, F.lit(PLANNED))

    def by_plan_number(self, target_batches: DataFrame | None = None) -> DataFrame:
        """Return the best priority 5 candidates: minimum depth, then nearest in time.

        The distance is 0 if either the batch or the order has no creation time.
        """
        inputs = self._plan_leads
        batches = _map_to_representatives(
            self._subjects if target_batches is None else target_batches, inputs.peers
        )
        fallbacks = inputs.links.groupBy("source", "depth").agg(
            F.max("latest").alias("latest"),
            F.max("latest_undated").alias("latest_undated"),
        )
        undated = (
            join_lookup(batches, fallbacks, ["source"], "inner")
            .selectExpr(
                "id", "depth", "if(time IS NULL, latest, latest_undated) AS value"
            )
            .filter(all_not_null("value"))
        )
        return union_all(
            find_nearest_linked_events(batches, inputs.links, inputs.events), undated
        ).selectExpr(
            "id AS batch_id",
            "value AS sales_order_id",
            f"{PLAN_NUMBER} AS priority",
            "bigint(NULL) AS linked_batch_id",
            "depth",
            "coalesce(distance, 0) AS distance",
        )

    def by_nearest_batch(self, target_batches: DataFrame | None = None) -> DataFrame:
        """Return priority 6 candidates: the nearest in time at each depth that could rank first."""
        inputs = self._batch_leads
        batches = _map_to_representatives(
            self._subjects if target_batches is None else target_batches, inputs.peers
        )
        return (
            find_nearest_linked_events(batches, inputs.links, inputs.events)
            .filter(F.col("distance") <= self._limits.time_distance // MICROSECOND)
            .selectExpr(
                "id AS batch_id",
                "value.sales_order_id",
                f"{NEAREST_BATCH} AS priority",
                "~value.complement AS linked_batch_id",
                "depth",
                "distance",
            )
        )

    def contenders(self) -> list[DataFrame]:
        """The candidates that could win: by genealogy, plan, plan number and nearest batch."""
        return run_concurrently(
            self._spark,
            lambda: self.by_genealogy(strongest_only=True),
            lambda: self.by_plan(strongest_only=True),
            self.by_plan_number,
            self.by_nearest_batch,
        )

    def best(self) -> DataFrame:
        """Return the best order for each batch that has at least one candidate.

        Estimates are computed only for batches with no higher-priority evidence.
        """
        genealogy_candidates, plan_candidates, plan_inputs, _ = run_concurrently(
            self._spark,
            lambda: checkpoint(self.by_genealogy(strongest_only=True)),
            lambda: self.by_plan(strongest_only=True),
            lambda: self._plan_leads,
            lambda: self._batch_leads,
        )
        traced = union_all(genealogy_candidates, plan_candidates)
        representatives_with_plan = plan_inputs.links.selectExpr(
            "source AS representative"
        )
        goods_with_plan = plan_inputs.peers.join(
            representatives_with_plan, "representative", "left_semi"
        )
        untraced = checkpoint(
            self._subjects.join(traced, F.expr("id = batch_id"), "left_anti").join(
                goods_with_plan.selectExpr("source", "true AS has_plan"),
                "source",
                "left",
            )
        )
        estimates = run_concurrently(
            self._spark,
            lambda: self.by_plan_number(untraced.filter("has_plan")),
            lambda: self.by_nearest_batch(untraced.filter("has_plan IS NULL")),
        )
        type_map = F.map_from_arrays(
            F.lit([*ASSIGNMENT_TYPES]), F.lit([*ASSIGNMENT_TYPES.values()])
        )
        days_difference = F.when(F.col("priority") == NEAREST_BATCH, _days_difference())
        return select_best_candidates(union_all(traced, *estimates)).select(
            "batch_id",
            "sales_order_id",
            "priority",
            type_map[F.col("priority")].alias("assignment_type"),
            F.col("depth").alias("assignment_depth"),
            "linked_batch_id",
            days_difference.alias("assignment_days_difference"),
        )

    @cached_property
    def _plan_leads(self) -> _SearchInputs:
        """The closest plan numbers at or above each product in the BOM, and their orders."""
        goods = self._table("goods")
        orders = checkpoint(_orders_with_plan(self._table("sales_orders")))
        latest_orders = orders.groupBy("plan").agg(
            F.max("sales_order_id").alias("latest"),
            F.max(F.when(F.col("time").isNull(), F.col("sales_order_id"))).alias(
                "latest_undated"
            ),
        )
        product_plans = checkpoint(
            join_lookup(_explode_plan_numbers(goods), latest_orders, ["plan"], "inner")
        )
        # Stop the traversal at products that have a plan, since their ancestors cannot be closer.
        goods_with_plan = product_plans.selectExpr("node AS source")
        links = structure.build_bom_links(goods).join(
            goods_with_plan, "source", "left_anti"
        )
        known_goods_ids = self._goods_ids().join(goods, "id", "left_semi")
        representative_map, reachability = run_concurrently(
            self._spark,
            lambda: find_representatives(links, known_goods_ids, apart=goods_with_plan),
            lambda: Reachability(links, known_goods_ids, self._limits.structure_depth),
        )
        reachable_plans = reachability.labels(
            product_plans, _select_representatives(representative_map)
        )
        min_depths = reachable_plans.groupBy("source").agg(
            F.min("depth").alias("depth")
        )
        closest_plans = join_lookup(
            reachable_plans, min_depths, ["source", "depth"], "left_semi"
        )
        events = orders.selectExpr("plan AS node", "time", "sales_order_id AS value")
        return _SearchInputs(
            representative_map,
            checkpoint(closest_plans.withColumnRenamed("plan", "node")),
            events,
        )

    @cached_property
    def _batch_leads(self) -> _SearchInputs:
        """Each product and its ancestor workflows, with their made-to-order batches."""
        goods = self._table("goods")
        max_distance = self._limits.time_distance // MICROSECOND
        order_batches, input_links = run_concurrently(
            self._spark,
            lambda: checkpoint(
                join_batches_to_orders(
                    self._table("batches"),
                    get_active_items(self._table("sales_orders")),
                )
                .join(
                    goods.selectExpr("id AS goods_id", "workflow_id"),
                    "goods_id",
                    "left",
                )
                .withColumn("time", to_epoch_micros("created_at"))
            ),
            lambda: structure.build_workflow_input_links(goods),
        )
        valid_links = input_links.join(goods, F.expr("source = id"), "left_semi")
        representative_map = find_representatives(
            valid_links, self._goods_ids(), order_batches.select("goods_id")
        )

        # A widely shared workflow would link every part to every machine. Stop once all of a
        # product's batches have a match within the time limit, since deeper matches rank lower.
        def find_unresolved_products(paths: DataFrame) -> DataFrame:
            events = order_batches.selectExpr("workflow_id AS node", "time")
            return find_unresolved_sources(
                _map_to_representatives(self._subjects, representative_map),
                paths,
                events,
                max_distance,
            )

        products = _select_representatives(representative_map)
        workflows = structure.trace_workflows(
            goods,
            valid_links,
            products,
            self._limits.structure_depth,
            find_unresolved_products,
        )
        links = union_all(
            products.selectExpr("source", "'goods ' || source AS node", "0 AS depth"),
            workflows.selectExpr("source", "'workflow ' || node AS node", "depth"),
        )
        # The bitwise complement reverses the sort order, so ties resolve to the lowest batch id.
        events = order_batches.selectExpr(
            "explode(array('goods ' || goods_id, 'workflow ' || workflow_id)) AS node",
            "time",
            "struct(sales_order_id, ~batch_id AS complement) AS value",
        )
        return _SearchInputs(representative_map, links, events)

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._source, name)

    def _goods_ids(self) -> DataFrame:
        return (
            self._subjects.filter(all_not_null("source"))
            .selectExpr("source AS id")
            .distinct()
        )


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Return the top-ranked candidate per batch, breaking ties by the highest sales order id."""
    sort_cols = [
        "priority",
        "depth",
        "distance",
        F.desc("sales_order_id"),
        F.asc_nulls_last("linked_batch_id"),
    ]
    return first_per_group(candidates, ["batch_id"], sort_cols)


def order_candidates(
    spark: SparkSession, source: Source, *, limits: SearchLimits = STANDARD_LIMITS
) -> DataFrame:
    """List every sales order that each batch can be traced to, with the evidence priority."""
    attribution = Attribution(spark, source, limits)
    candidates = run_concurrently(spark, attribution.by_genealogy, attribution.by_plan)
    return union_all(*candidates).drop("distance")


def plan_number_candidates(
    spark: SparkSession, source: Source, *, limits: SearchLimits = STANDARD_LIMITS
) -> DataFrame:
    """Match products to sales orders by their own plan numbers or those of their BOM ancestors."""
    goods = read_table(spark, source, "goods")
    orders = checkpoint(
        _orders_with_plan(read_table(spark, source, "sales_orders")).drop("time")
    )
    product_plans = _explode_plan_numbers(goods).join(
        orders.select("plan").distinct(), "plan", "left_semi"
    )
    reachability = Reachability(
        structure.build_bom_links(goods), goods.select("id"), limits.structure_depth
    )
    matched = fan_out_join(reachability.labels(product_plans), orders, ["plan"])
    return matched.selectExpr("source AS goods_id", "sales_order_id", "depth")


def nearest_batch_candidate(
    spark: SparkSession, source: Source, *, limits: SearchLimits = STANDARD_LIMITS
) -> DataFrame:
    """Estimate each batch's order from the nearest made-to-order batch of its product or an ancestor."""
    return select_best_candidates(
        Attribution(spark, source, limits).by_nearest_batch()
    ).select(
        "batch_id",
        "sales_order_id",
        "linked_batch_id",
        "depth",
        _days_difference().alias("days_difference"),
    )


def best_order(
    spark: SparkSession, source: Source, *, limits: SearchLimits = STANDARD_LIMITS
) -> DataFrame:
    """Attribute each batch to one sales order using its highest-priority evidence."""
    return Attribution(spark, source, limits).best()


def _best_evidence_per_node(evidence: DataFrame, kind_col: str) -> DataFrame:
    """Keep the best evidence per node and kind, breaking ties like ``select_best_candidates``."""
    order_id = F.col("sales_order_id")
    linked_batch_id = F.col("linked_batch_id")
    sort_key = F.struct(
        F.bitwise_not(order_id), linked_batch_id.isNull(), linked_batch_id, order_id
    )
    return evidence.groupBy("node", kind_col).agg(F.min(sort_key).alias("value"))


def _to_traced_candidates(evidence: DataFrame, priority: Column) -> DataFrame:
    return (
        evidence.select("*", "value.*") if "value" in evidence.columns else evidence
    ).select(
        F.col("source").alias("batch_id"),
        "sales_order_id",
        priority.alias("priority"),
        "linked_batch_id",
        "depth",
        F.lit(0).alias("distance"),
    )


def _select_representatives(representative_map: DataFrame) -> DataFrame:
    return representative_map.filter("source = representative").select("source")


def _map_to_representatives(
    batches: DataFrame, representative_map: DataFrame
) -> DataFrame:
    return batches.join(representative_map, "source").selectExpr(
        "id", "representative AS source", "time"
    )


def _orders_with_plan(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("id").alias("sales_order_id"),
        attribute("free_attributes", PLAN_NUMBER_KEY).alias("plan"),
        to_epoch_micros("created_at").alias("time"),
    ).filter(all_not_null("plan"))


def _explode_plan_numbers(goods: DataFrame) -> DataFrame:
    plans = extract_string_elements("free_attributes", PLANS_KEY)
    return goods.select(F.col("id").alias("node"), F.explode(plans).alias("plan"))


def _days_difference() -> Column:
    return micros_to_units("distance", DAY, 1)
