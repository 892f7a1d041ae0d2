"""Connected components and cycle detection for a graph of ``(source, node)`` edges.

Both algorithms keep one label per node and never collect a component's members into a list, so one
giant component costs no more than many small ones.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlytics.operators.joins import join_lookup, union_all
from plantlytics.operators.lineage import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_parquet,
    run_concurrently,
)
from plantlytics.operators.sizing import broadcast_within_limit

_PASSES_PER_REWRITE = 4
# Keep trimming dead ends while each pass retains at most this fraction of the edges.
_TRIM_REPEAT_THRESHOLD = 0.9


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` per node with an edge; ``component`` is the minimum id."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(source, node), struct(node AS source, source AS node)))"
    )
    labels = _propagate_min_label(checkpoint(symmetric_edges), undirected=True)
    return _with_component_sizes(labels)


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node on a cycle.

    Each component is a strongly connected component, identified by its minimum node id.

    All its members share the same minimum upstream node and the same minimum downstream node. When
    the two are equal, the component is resolved. Otherwise, edges whose endpoints differ on either
    cannot be on a cycle and are dropped, and the search repeats on the remaining edges. Ids are
    hashed one-to-one first, so that a chain of increasing ids does not shrink by only one node per
    iteration.
    """
    edges = checkpoint(
        edges.filter("source IS NOT NULL AND node IS NOT NULL").distinct()
    )
    hashed_edges = edges.selectExpr(
        "xxhash64(source) AS source", "xxhash64(node) AS node"
    )
    unresolved_edges = hashed_edges.filter("source <> node")
    resolved_labels = [hashed_edges.selectExpr("node", "node AS label").limit(0)]
    while (remaining := _trim_dead_ends(unresolved_edges)) is not None:
        new_labels, unresolved_edges = _split_by_min_max_labels(
            materialize_to_parquet(remaining)
        )
        resolved_labels.append(new_labels)

    nodes = edges.groupBy("node").agg(
        F.bool_or(F.expr("source = node")).alias("lists_itself")
    )
    labels = (
        nodes.withColumn("scrambled", F.xxhash64("node"))
        .join(
            union_all(*resolved_labels).withColumnRenamed("node", "scrambled"),
            "scrambled",
            "left",
        )
        .selectExpr("node", "lists_itself", "coalesce(label, scrambled) AS label")
    )
    return (
        _with_component_sizes(labels)
        .filter("size > 1 OR lists_itself")
        .drop("lists_itself")
    )


def _trim_dead_ends(edges: DataFrame) -> DataFrame | None:
    """Drop edges with no predecessor or no successor until a pass removes too few.

    Return None if no edges remain.
    """
    edges, metrics = checkpoint_with_metrics(edges)
    while previous_count := metrics["rows"]:
        interior_nodes = (
            edges.selectExpr("stack(2, source, true, node, false) AS (id, is_left)")
            .groupBy("id")
            .agg(F.expr("min(is_left) < max(is_left) AS is_passed"))
            .filter("is_passed")
        )
        interior_nodes = broadcast_within_limit(interior_nodes, previous_count)
        edges, metrics = checkpoint_with_metrics(
            edges.join(interior_nodes, F.expr("source = id"), "left_semi").join(
                interior_nodes, F.expr("node = id"), "left_semi"
            )
        )
        if metrics["rows"] > previous_count * _TRIM_REPEAT_THRESHOLD:
            return edges
    return None


def _split_by_min_max_labels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the labels of the components resolved in this pass, and the unresolved edges."""
    upstream, downstream = run_concurrently(
        edges.sparkSession,
        lambda: _propagate_min_label(edges),
        lambda: _propagate_min_label(
            edges.selectExpr("node AS source", "source AS node")
        ),
    )
    min_labels = upstream.join(
        downstream.withColumnRenamed("label", "downstream"), "node"
    )
    unresolved = min_labels.filter("label <> downstream")
    unresolved_edges = edges.join(
        unresolved.withColumnRenamed("node", "source"), "source"
    ).join(unresolved, ["node", "label", "downstream"], "left_semi")
    resolved_labels = min_labels.filter("label = downstream").select("node", "label")
    return resolved_labels, unresolved_edges.select("source", "node")


def _propagate_min_label(edges: DataFrame, undirected: bool = False) -> DataFrame:
    """Return ``(node, label)`` with the minimum id that reaches each node, including its own.

    In each iteration, a node adopts its label's label (pointer jumping) and sends it along its
    edges. In an undirected graph the message also goes to the neighbour's label, which merges whole
    trees at once and converges in about log n iterations (Zhang, Azad and Hu, "FastSV", 2020).
    """
    messages = edges.selectExpr(
        "explode(array(source, node)) AS node", "source AS label"
    )
    messages = messages.selectExpr(
        "node", "least(node, label) AS label", "node AS before"
    )
    for iteration in count(1):
        min_labels = (
            messages.groupBy("node")
            .min("label", "before")
            .toDF("node", "label", "before")
        )
        state, metrics = checkpoint_with_metrics(
            min_labels, changed=F.expr("count_if(label < before)")
        )
        labels = state.drop("before")
        if not metrics["changed"]:
            return labels
        if iteration % _PASSES_PER_REWRITE == 0:
            labels = materialize_to_parquet(labels)

        label_lookup = broadcast_within_limit(labels, metrics["rows"])
        parent_labels = label_lookup.toDF("via", "label")
        self_messages = labels.selectExpr("node", "label AS via", "label AS before")
        propagated = edges.join(label_lookup.toDF("source", "via"), "source")
        if undirected:
            propagated = propagated.join(
                label_lookup.toDF("node", "root"), "node"
            ).selectExpr("explode(array(node, root)) AS node", "via")
        messages = union_all(self_messages, propagated.select("node", "via")).join(
            parent_labels, "via"
        )


def _with_component_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labels, sizes, ["label"]).drop("label")
