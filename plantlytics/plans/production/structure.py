"""Product structure: where-used analysis by bill of materials (BOM) and by operations."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.columns import is_not_true, all_not_null
from plantlytics.operators.components import find_cyclic_components
from plantlytics.operators.graph import paths_via, shortest_paths
from plantlytics.operators.joins import fan_out_join
from plantlytics.operators.lineage import checkpoint
from plantlytics.sources.tables import Source, read_table

MAX_DEPTH = 20


def build_bom_links(goods: DataFrame) -> DataFrame:
    """Build edges from each part to its parent products, skipping ignored BOM lines."""
    return (
        goods.select("id", F.inline("bom"))
        .filter(is_not_true("ignored") & all_not_null("part_goods_id"))
        .selectExpr("part_goods_id AS source", "id AS node")
    )


def build_workflow_input_links(goods: DataFrame) -> DataFrame:
    """Build edges from each component to the workflows that consume it."""
    return checkpoint(
        goods.select("workflow_id", F.inline("operations"))
        .filter(is_not_true("deleted") & all_not_null("workflow_id"))
        .selectExpr("explode(component_ids) AS source", "workflow_id AS node")
        .distinct()
    )


def trace_workflows(
    goods: DataFrame,
    input_edges: DataFrame,
    goods_ids: DataFrame,
    max_depth: int,
    filter_unresolved: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the shortest paths from each of ``goods_ids`` to its downstream workflows.

    A component is used in every product of a workflow that consumes it. Traversing from workflow
    to workflow avoids creating an edge per component-product pair. ``input_edges`` is the output
    of ``build_workflow_input_links``. See ``paths_via`` for the ``filter_unresolved`` callback.
    """
    workflow_edges = input_edges.join(
        goods.selectExpr("id AS source", "workflow_id"), "source"
    )
    return paths_via(
        input_edges.join(goods_ids.toDF("source"), "source", "left_semi"),
        workflow_edges.selectExpr("workflow_id AS source", "node"),
        max_depth,
        filter_unresolved,
    )


def bom_where_used(
    spark: SparkSession, source: Source, *, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """List the assemblies and machines that use each product, according to the BOM."""
    goods = read_table(spark, source, "goods")
    paths = shortest_paths(build_bom_links(goods), goods.select("id"), max_depth)
    return paths.selectExpr("source AS goods_id", "node AS ancestor_id", "depth")


def operation_where_used(
    spark: SparkSession, source: Source, *, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """List the products that use each component, according to workflow operations."""
    goods = read_table(spark, source, "goods")
    products = goods.filter(all_not_null("workflow_id")).selectExpr(
        "workflow_id AS node", "id"
    )
    paths = trace_workflows(
        goods, build_workflow_input_links(goods), goods.select("id"), max_depth
    )
    ancestors = (
        fan_out_join(paths, products, ["node"])
        .filter("source <> id")
        .selectExpr("source AS goods_id", "id AS ancestor_id", "depth")
    )
    return goods.selectExpr("id AS goods_id", "id AS ancestor_id", "0 AS depth").union(
        ancestors
    )


def bom_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find products with circular BOM references, which break costing and material planning."""
    cycles = find_cyclic_components(build_bom_links(read_table(spark, source, "goods")))
    return cycles.selectExpr(
        "node AS goods_id", "component AS loop_id", "size AS loop_size"
    )
