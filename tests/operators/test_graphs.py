"""Test the graph operators against a pure-Python breadth-first search."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plantlytics.operators import graph
from plantlytics.operators.components import (
    connected_components,
    find_cyclic_components,
)
from plantlytics.operators.graph import (
    Reachability,
    paths_via,
    find_representatives,
    shortest_paths,
    shortest_paths_from_edges,
)
from plantlytics.operators.sizing import MAX_BROADCAST_ROWS
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    create_session_with_settings,
)


def chain(nodes):
    return list(zip(nodes, nodes[1:]))


def random_graphs(seed, count=25):
    """Return the edges of small, disjoint random graphs with cycles and duplicate edges."""
    rng = random.Random(seed)
    return [
        (base + rng.randrange(9), base + rng.randrange(9))
        for base in range(-100, -100 + 10 * count, 10)
        for _ in range(rng.randrange(4, 16))
    ]


def diamond_chain(first_node, count):
    """Return the edges of a chain of diamonds with 2^count shortest paths from end to end."""
    diamond_edges = [(0, 1), (0, 2), (1, 3), (2, 3)]
    return [
        (first_node + 3 * n + a, first_node + 3 * n + b)
        for n in range(count)
        for a, b in diamond_edges
    ]


def shortest_routes_from(start, links, max_depth=None, first_links=None):
    """Return the shortest route to each reachable node, breaking ties lexicographically."""
    routes, frontier = {start: ()}, [start]
    while frontier and (max_depth is None or len(routes[frontier[0]]) < max_depth):
        active_links = (
            first_links if first_links is not None and frontier == [start] else links
        )
        candidates_by_node = defaultdict(list)
        for source, node in active_links:
            if source in frontier and node is not None and node not in routes:
                candidates_by_node[node].append((*routes[source], node))
        routes |= {
            node: min(candidates) for node, candidates in candidates_by_node.items()
        }
        frontier = list(candidates_by_node)
    return routes


def expected_depths(starts, links, max_depth=None, first_links=None):
    return sorted(
        (start, node, len(route))
        for start in starts
        for node, route in shortest_routes_from(
            start, links, max_depth, first_links
        ).items()
    )


def nodes_of(links):
    return sorted({node for link in links for node in link if node is not None})


def make_links_df(spark, links):
    return spark.createDataFrame(links, "source bigint, node bigint").coalesce(2)


def make_ids_df(spark, ids):
    return spark.createDataFrame([(node_id,) for node_id in ids], "id bigint").coalesce(
        2
    )


MIXED_LINKS = [
    *random_graphs(1),
    *chain(range(1000, 1036)),
    *diamond_chain(2000, 12),
    (None, 1),
    (1, None),
]


@pytest.mark.parametrize("max_depth", [None, 0, 1, 20])
def test_shortest_paths(spark, max_depth):
    starts = [*nodes_of(MIXED_LINKS)[::2], 9999]
    paths_df = shortest_paths(
        make_links_df(spark, MIXED_LINKS), make_ids_df(spark, starts), max_depth
    )
    assert collect_sorted_rows(paths_df) == expected_depths(
        starts, MIXED_LINKS, max_depth
    )


def test_shortest_paths_through_high_degree_hub(pressed):
    spokes = [link for node in range(1, 80) for link in ((node, 0), (0, -node))]
    links = spokes + chain([-1, 100, 101, 102])
    paths_df = shortest_paths(
        make_links_df(pressed, links), make_ids_df(pressed, [1, 2, 100])
    )
    assert collect_sorted_rows(paths_df) == expected_depths([1, 2, 100], links)


def test_shortest_paths_from_strongly_connected_component(spark):
    spokes = [link for node in range(1, 80) for link in ((node, 0), (0, node))]
    links = spokes + chain([1, 100, 101])
    paths_df = shortest_paths(
        make_links_df(spark, links), make_ids_df(spark, range(40))
    )
    assert collect_sorted_rows(paths_df) == expected_depths(range(40), links)


def test_long_chain_converges_in_few_iterations(spark):
    links_df = spark.range(600).selectExpr("id AS source", "id + 1 AS node")
    paths_df = shortest_paths(links_df, spark.range(600))
    assert get_physical_plan(paths_df).count("ExistingRDD") == 11
    assert (
        paths_df.count()
        == paths_df.filter("depth = node - source").count()
        == 601 * 602 // 2 - 1
    )


def test_single_source_shortest_paths_in_large_graph(pressed):
    paths_df = shortest_paths(
        make_links_df(pressed, MIXED_LINKS), make_ids_df(pressed, [2000]), 4
    )
    assert collect_sorted_rows(paths_df) == expected_depths([2000], MIXED_LINKS, 4)


def test_shortest_paths_break_route_ties_lexicographically(spark):
    links_df = make_links_df(spark, MIXED_LINKS).withColumn("route", F.array("node"))
    paths_df = shortest_paths(
        links_df, make_ids_df(spark, nodes_of(MIXED_LINKS)), 20, routes=True
    )
    assert collect_sorted_rows(
        paths_df.filter("depth > 0"), "source", "route"
    ) == sorted(
        (start, route)
        for start in nodes_of(MIXED_LINKS)
        for route in shortest_routes_from(start, MIXED_LINKS, 20).values()
        if route
    )


def test_paths_via_counts_first_edge_and_can_revisit_source(spark):
    links_df = make_links_df(spark, chain([2, 3, 1, 4]))
    paths_df = paths_via(make_links_df(spark, [(1, 2)]), links_df, 3)
    assert collect_sorted_rows(paths_df) == [(1, 1, 3), (1, 2, 1), (1, 3, 2)]


def test_shortest_paths_from_edges_never_revisit_source(spark):
    links = random_graphs(2)
    first_links = links[::2]
    paths_df = shortest_paths_from_edges(
        make_links_df(spark, first_links), make_links_df(spark, links)
    )
    assert collect_sorted_rows(paths_df) == [
        row
        for row in expected_depths(nodes_of(links), links, None, first_links)
        if row[2]
    ]


def with_hub(links):
    """Return the links plus a hub whose degree is high enough to prevent building shortcuts."""
    return links + [
        link for node in range(3001, 3100) for link in ((node, 3000), (3000, -node))
    ]


@pytest.mark.parametrize(
    "links", [MIXED_LINKS, with_hub(MIXED_LINKS)], ids=["by shortcuts", "backwards"]
)
def test_reachability_returns_nearest_match_per_label(spark, links):
    rng = random.Random(5)
    labels = [
        (rng.choice(nodes_of(links)), rng.choice([1, 2, None]), n) for n in range(150)
    ]
    labels_df = spark.createDataFrame(labels, "node bigint, label int, value int")
    starts, nearest = nodes_of(links)[::2], {}
    for start in starts:
        routes = shortest_routes_from(start, links, 4)
        for node, label, value in labels:
            if node in routes:
                candidate = (len(routes[node]), value)
                nearest[start, label] = min(
                    nearest.get((start, label), candidate), candidate
                )

    reachability = Reachability(
        make_links_df(spark, links), make_ids_df(spark, starts), 4
    )
    rows_with_values = collect_sorted_rows(
        reachability.labels(labels_df), "source", "label", "depth", "value"
    )
    assert {row[:2]: row[2:] for row in rows_with_values} == nearest and len(
        rows_with_values
    ) == len(nearest)
    assert collect_sorted_rows(reachability.labels(labels_df.drop("value"))) == [
        row[:3] for row in rows_with_values
    ]


def test_backward_propagation_breaks_route_ties_lexicographically(spark):
    links = with_hub(MIXED_LINKS)
    targets = nodes_of(MIXED_LINKS)[::3]
    links_df = make_links_df(spark, links).withColumn("route", F.array("node"))
    reachability = Reachability(
        links_df, make_ids_df(spark, nodes_of(links)), 5, routes=True
    )
    result_df = reachability.labels(
        make_ids_df(spark, targets).selectExpr("id AS node", "id AS goal")
    )
    assert collect_sorted_rows(result_df, "source", "goal", "route") == sorted(
        (start, node, route)
        for start in nodes_of(links)
        for node, route in shortest_routes_from(start, links, 5).items()
        if node in targets
    )


def test_hub_fan_out_is_distributed_across_partitions(pressed, monkeypatch):
    partition_sizes = []
    original_join = graph.fan_out_join

    def join_and_record_sizes(*args):
        joined_df = original_join(*args)
        partition_sizes.extend(
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return joined_df

    monkeypatch.setattr(graph, "fan_out_join", join_and_record_sizes)
    shortest_paths(
        make_links_df(pressed, with_hub([])), make_ids_df(pressed, range(3000, 3100))
    )
    assert sum(partition_sizes) == 99 * 99 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


def test_ids_with_the_same_links_share_a_representative(spark):
    links = [(1, 8), (1, 9), (2, 9), (2, 8), (2, 8), (3, 8), (4, 8), (4, 9), (7, 7)]
    representatives_df = find_representatives(
        make_links_df(spark, links), spark.range(1, 8), make_ids_df(spark, [4])
    )
    assert collect_sorted_rows(representatives_df) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
        (7, 7),
    ]


def expected_groups(nodes, get_members):
    members_by_node = {node: get_members(node) for node in nodes}
    return [
        (node, min(group), len(group))
        for node, group in members_by_node.items()
        if group
    ]


def test_connected_components(either_session):
    links = random_graphs(3) + chain(random.Random(3).sample(range(1000, 1150), 150))
    undirected_links = links + [(node, source) for source, node in links]
    assert collect_sorted_rows(
        connected_components(make_links_df(either_session, links))
    ) == expected_groups(
        nodes_of(links), lambda node: set(shortest_routes_from(node, undirected_links))
    )


def test_find_cyclic_components(spark):
    ascending_cycle = [*range(1000, 1040), 1000]
    descending_cycle = [*range(2030, 2000, -1), 2030]
    links = (
        random_graphs(4)
        + chain(ascending_cycle)
        + chain([1005, 1500, 1501, *descending_cycle])
    )
    reachable = {
        node: set(shortest_routes_from(node, links)) for node in nodes_of(links)
    }

    def get_cyclic_component(node):
        members = {other for other in reachable[node] if node in reachable[other]}
        return members if len(members) > 1 or (node, node) in links else set()

    assert collect_sorted_rows(
        find_cyclic_components(make_links_df(spark, links))
    ) == expected_groups(nodes_of(links), get_cyclic_component)


def test_large_graph_without_hubs_skips_route_counting(spark, monkeypatch):
    monkeypatch.setattr(
        graph, "_count_routes", lambda *_: pytest.fail("routes were counted")
    )
    links_df = (
        spark.range(400_000)
        .filter("id % 4 < 3")
        .selectExpr("id AS source", "id + 1 AS node")
    )
    paths_df = shortest_paths(links_df, spark.range(400_000))
    expected = [(depth, 100_000 * (4 - depth)) for depth in range(4)]
    assert collect_sorted_rows(paths_df.groupBy("depth").count()) == expected


@pytest.mark.parametrize("partitions", [4, 1000], ids=["tallied", "counted"])
def test_hub_in_large_graph_disables_shortcuts(spark, partitions):
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        MAX_BROADCAST_ROWS.setting: 0,
    }
    session = create_session_with_settings(spark, settings)
    pairs_df = session.range(10_000, 610_000, 2).selectExpr(
        "id AS source", "id + 1 AS node"
    )
    spokes_df = session.range(1, 2500).selectExpr(
        "stack(2, id, 0L, 0L, -id) AS (source, node)"
    )
    reachability = Reachability(pairs_df.union(spokes_df), session.range(610_000))
    assert reachability._walk.path_count == 300_000 + 2 * 2499
