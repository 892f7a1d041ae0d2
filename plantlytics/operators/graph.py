"""Shortest paths in directed graphs with cycles, diamonds and hubs.

A graph is a DataFrame of links ``(source, node)``. A path table has the same columns plus
``depth``, the fewest links between the two, and holds each pair once however many routes join it.

A hub with n links in and n out lies on n² paths. So ask for paths only where they are the result.
``Reach.labels`` finds what lies at their ends without forming them.
"""

from collections.abc import Callable, Sequence
from math import inf
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlytics.operators.joins import fan_out_join, join_lookup, union_all
from plantlytics.operators.lineage import checkpoint, checkpoint_with_metrics
from plantlytics.operators.sizing import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    MAX_JOIN_FANOUT,
    broadcast_within_limit,
    has_small_inputs,
    estimate_join_rows,
    can_collect_sketches,
    count_min_sketch_agg,
    decode_sketch_counts,
    estimate_max_key_counts,
)

# A pass is cheap if it joins few routes, or at most this many for each link of the graph.
_SMALL_ROUTE_COUNT = 2000
_ROUTES_PER_EDGE = 16
# Where the paths are wanted anyway, it may also join this many for each known path.
_ROUTES_PER_PATH = 4
# With fewer starts than this for each link, a large graph is not worth building shortcuts for.
_SOURCES_PER_EDGE = 0.01
# Unreachable links are peeled off again as long as a pass leaves less than this share.
_PEEL_REPEAT_THRESHOLD = 0.7
# The partitions that the passes add are merged up to this size, while every core still gets one.
_PATHS_PER_TASK = 500_000


class Reachability:
    """What lies within ``max_depth`` links of some starts; without a limit, at any distance.

    ``starts`` has one column of distinct ids. Every start reaches itself, at depth 0 only.

    The graph first gets shortcuts. Each pass extends the longest known paths by all known paths,
    which doubles the depth covered: 30 levels take five passes. The routes of a pass are gauged
    beforehand, and the doubling stops where a hub or a dense part would make them outgrow the
    links. Each question is then finished in its own way, in strides of the depth reached.

    With ``routes``, each link has a one-element array ``route``, and each result gets the smallest
    concatenation of these among its shortest routes.
    """

    def __init__(
        self,
        links: DataFrame,
        starts: DataFrame,
        max_depth: int | None = None,
        *,
        routes: bool = False,
    ):
        self._starts = starts.toDF("source")
        self._max_depth = inf if max_depth is None else max_depth
        self._no_route = (
            {"route": F.array().cast(links.schema["route"].dataType)} if routes else {}
        )
        self._walk = walk = _Walk(links, self._max_depth, "route" if routes else None)
        self._may_double = True
        if walk.path_count > MAX_GROUP_ROWS.of(links):
            self._starts, measured = checkpoint_with_metrics(self._starts)
            if measured["rows"] < walk.path_count / 2:
                walk.drop_unreachable_links(self._starts)
            self._may_double = measured["rows"] >= walk.path_count * _SOURCES_PER_EDGE
        self._cheap = max(_SMALL_ROUTE_COUNT, walk.path_count * _ROUTES_PER_EDGE)
        self._double(lambda: self._cheap)

    def paths(self) -> DataFrame:
        """``(source, node, depth)`` from each start to everything that it reaches."""
        self._double(lambda: self._walk.path_count * _ROUTES_PER_PATH)
        walk = self._walk
        if walk.unfinished:
            walk = walk.of_sources(self._starts).finish(
                walk.as_shortcuts(), self._cheap
            )
        return self._with_starts(walk.paths, self._starts)

    def labels(self, labels: DataFrame, starts: DataFrame | None = None) -> DataFrame:
        """Each distinct label that a start reaches, as ``(source, ..., depth)``.

        ``labels`` has a ``node`` that holds the label, and any other columns that are the label.
        A column ``value`` is no part of it: of the nearest holders' values, the least is returned.
        ``starts`` may name some of the starts.

        Where the shortcuts stop at a hub, the labels spread backwards among the nodes that the
        starts reach. That takes a row for each node and label, however many paths join them.
        """
        starts = self._starts if starts is None else starts.toDF("source")
        carried = "value" if "value" in labels.columns else self._walk.carried
        keys = [name for name in labels.columns if name not in ("node", "value")]
        if not self._walk.unfinished:
            paths = self._with_starts(self._walk.paths, starts)
            may_crowd = (
                carried != "value"
                and self._walk.most_ending > MAX_JOIN_FANOUT.of(paths)
            )
            join = fan_out_join if may_crowd else DataFrame.join
            return min_depth_per_key(
                join(labels, paths, ["node"]), ["source", *keys], carried
            )

        shortcuts = self._walk.as_shortcuts()
        flood = _Walk(
            starts.selectExpr("0 AS source", "source AS node"), self._max_depth, depth=0
        )
        reached = flood.finish(shortcuts, self._cheap).paths.select("node")
        held = labels.join(reached, "node", "left_semi").withColumns(
            {"source": F.struct(F.lit(0), *keys), **self._no_route}
        )
        spread = _Walk(held, self._max_depth, carried, depth=0)
        spread.finish(self._walk.as_way_back(reached), self._cheap)
        found = spread.paths.join(starts.toDF("node"), "node", "left_semi")
        label = (F.col("source")[key].alias(key) for key in keys)
        return found.select(
            F.expr("node AS source"), *label, "depth", *filter(None, [carried])
        )

    def paths_via(
        self,
        first_links: DataFrame,
        unsettled: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Shortest paths that lead to a start by one of ``first_links``, and on from there.

        The sources need not be nodes of the graph. If they are, a path may lead back to its source.
        ``unsettled`` is shown the paths up to some depth, and names the sources that need longer
        ones; the others may get none.
        """
        if not self._walk.unfinished and unsettled is None:
            first = first_links.selectExpr("source AS origin", "node AS source")
            paths = fan_out_join(first, self.paths(), ["source"])
            return min_depth_per_key(
                paths.selectExpr("origin source", "node", "depth + 1 depth")
            )
        walk = _Walk(first_links, self._max_depth + 1, may_return=True)
        cheap = max(self._cheap, walk.path_count * _ROUTES_PER_EDGE)
        return walk.finish(self._walk.as_shortcuts(), cheap, unsettled).paths

    def _double(self, allowed: Callable[[], int]) -> None:
        walk = self._walk
        while (
            self._may_double
            and walk.unfinished
            and walk.advance(walk.as_shortcuts(), allowed())
        ):
            pass

    def _with_starts(self, paths: DataFrame, starts: DataFrame) -> DataFrame:
        itself = starts.selectExpr("source", "source AS node", "0 AS depth")
        reached = paths.join(starts, "source", "left_semi")
        return reached.unionByName(itself.withColumns(self._no_route))


def shortest_paths(
    links: DataFrame,
    starts: DataFrame,
    max_depth: int | None = None,
    *,
    routes: bool = False,
) -> DataFrame:
    """``(source, node, depth)`` for everything within ``max_depth`` links of each start."""
    return Reachability(links, starts, max_depth, routes=routes).paths()


def paths_via(
    first_links: DataFrame,
    links: DataFrame,
    max_depth: int,
    unsettled: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Shortest paths that consist of one of ``first_links`` and then any ``links``."""
    reach = Reachability(
        links, first_links.select("node").distinct(), max(max_depth - 1, 0)
    )
    return reach.paths_via(first_links, unsettled).filter(F.col("depth") <= max_depth)


def shortest_paths_from_edges(
    first_links: DataFrame, links: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Shortest paths that leave their source by one of ``first_links`` and never return to it.

    A shortcut could lead through the source unseen, so this takes one pass per level.
    """
    walk = _Walk(first_links, inf if max_depth is None else max_depth)
    if walk.unfinished:
        walk.finish(_Walk(links, inf).as_shortcuts(), inf)
    return walk.paths


def find_representatives(
    links: DataFrame, ids: DataFrame, apart: DataFrame
) -> DataFrame:
    """``(source, representative)``: for each of ``ids``, the lowest with the same outgoing links.

    One walk then serves all that go into the same hub. The ids in ``apart`` stand for themselves.
    Sets of links are compared by two 64-bit hashes.
    """
    ids = ids.toDF("source")
    ends = union_all(
        links.select("source", "node"),
        apart.toDF("source").withColumn("itself", F.col("source")),
    )
    ends = union_all(ends.join(ids, "source", "left_semi"), ids).distinct()
    is_link = F.col("node").isNotNull()
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), is_link, "node", "itself")) for seed in (1, 2)
    )
    hashed = ends.groupBy("source").agg(F.struct(*hashes).alias("links"))
    lowest = hashed.groupBy("links").agg(F.min("source").alias("representative"))
    return checkpoint(join_lookup(hashed, lowest, ["links"]).drop("links"))


def min_depth_per_key(
    rows: DataFrame,
    keys: Sequence[str] = ("source", "node"),
    carried: str | None = None,
) -> DataFrame:
    """The least ``depth`` for each key, with the least value that ``carried`` has there."""
    if carried is None:
        return rows.groupBy(*keys).agg(F.min("depth").alias("depth"))
    best = rows.groupBy(*keys).agg(F.min(F.struct("depth", carried)).alias("best"))
    return best.select(*keys, "best.*")


class _Shortcuts(NamedTuple):
    """All ``size`` paths of up to ``stride`` links, named for joining to the ends of others.

    ``leaving`` tallies them by the node that they leave; unless ``tallied``, it is a mere bound.
    """

    paths: DataFrame
    size: int
    stride: float
    leaving: np.ndarray
    tallied: bool
    backwards: bool = False

    def single_steps(self) -> "_Shortcuts":
        return self._replace(paths=self.paths.filter("length = 1"), stride=1)


class _Walk:
    """All shortest paths of up to ``depth`` links. Each pass checkpoints only what it adds.

    A walk that begins at depth 0 has labels as sources, not nodes. While the paths or the tasks are
    few, paths are tallied as they are stored, which mostly shows the next pass to be cheap without
    a further job.
    """

    def __init__(
        self,
        first: DataFrame,
        max_depth: float,
        carried: str | None = None,
        *,
        depth: int = 1,
        may_return: bool = False,
    ):
        self._max_depth = max_depth
        self._may_return = may_return or depth == 0
        self.carried = carried
        self.depth = min(depth, max_depth)
        if "depth" not in first.columns:
            first = first.withColumn("depth", F.lit(depth))
        first = self._onward(first.filter(f"depth <= {self.depth}"))
        self._store(
            min_depth_per_key(first, carried=carried),
            has_small_inputs(first, MAX_BROADCAST_ROWS),
        )

    @property
    def unfinished(self) -> bool:
        """Whether there may be longer paths to find."""
        return self._frontier_size > 0 and self.depth < self._max_depth

    @property
    def most_ending(self) -> float:
        """A high estimate of the most paths that end at one node."""
        return (
            estimate_max_key_counts(self.ending) if self._tallied else self.ending
        ).max()

    def as_shortcuts(self) -> _Shortcuts:
        """The paths known now. If there are no longer ones, one stride goes any distance."""
        names = {"source": "via", "node": "end", "depth": "length", "route": "rest"}
        stride = self.depth if self._frontier_size else inf
        paths = self.paths.withColumnsRenamed(names)
        return _Shortcuts(paths, self.path_count, stride, self.leaving, self._tallied)

    def as_way_back(self, nodes: DataFrame) -> _Shortcuts:
        """The paths known now, turned round, as far as they lead back to the nodes."""
        forwards = self.as_shortcuts()
        turned = forwards.paths.withColumns({"via": F.col("end"), "end": F.col("via")})
        paths, measured = checkpoint_with_metrics(
            turned.join(nodes.toDF("end"), "end", "left_semi")
        )
        size = measured["rows"]
        return forwards._replace(
            paths=paths, size=size, leaving=self.ending, backwards=True
        )

    def of_sources(self, sources: DataFrame) -> "_Walk":
        """A walk that goes on from here with some sources only."""
        own = self.paths.join(sources, "source", "left_semi")
        return _Walk(own, self._max_depth, self.carried, depth=self.depth)

    def finish(
        self,
        shortcuts: _Shortcuts,
        cheap: float,
        unsettled: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "_Walk":
        """Walk to the end, in full strides where they are cheap and otherwise link by link."""
        while self.unfinished:
            allowed = max(cheap, self.path_count * _ROUTES_PER_PATH)
            is_only_way = shortcuts.stride == 1 and unsettled is None
            if not self.advance(shortcuts, inf if is_only_way else allowed):
                sources = unsettled and checkpoint(
                    unsettled(self.paths).select("source")
                )
                self.advance(shortcuts.single_steps(), inf, sources)
        return self

    def advance(
        self, shortcuts: _Shortcuts, allowed: float, sources: DataFrame | None = None
    ) -> bool:
        """Extend the longest paths by the shortcuts, unless that joins more routes than allowed."""
        covered, known = self.depth, self.paths
        frontier = self._newest.filter(f"depth = {covered}")
        if sources is not None:
            frontier = frontier.join(sources, "source", "left_semi")
        routes, at_one_node = self._estimate_routes(shortcuts)
        if routes > allowed or at_one_node > MAX_GROUP_ROWS.of(known):
            routes, at_one_node = _count_routes(frontier, shortcuts)
        if routes > allowed:
            return False

        self.depth = min(covered + shortcuts.stride, self._max_depth)
        frontier = frontier.withColumnRenamed("node", "via")
        # A path that carries its route weighs as much as it has links.
        weight = max(covered, 1) if self.carried == "route" else 1
        if (
            self._frontier_size * weight
            <= MAX_BROADCAST_ROWS.of(known)
            < self.path_count
        ):
            # Few paths get this deep, so the many that have ended need not be shuffled again.
            frontier = F.broadcast(frontier)
            known = known.join(frontier, "source", "left_semi")
        onward = shortcuts.paths.filter(F.col("length") <= self.depth - covered)
        if at_one_node > MAX_GROUP_ROWS.of(known):
            joined = fan_out_join(frontier, onward, ["via"])
        else:
            weight = self.depth - covered if self.carried == "route" else 1
            joined = frontier.join(
                broadcast_within_limit(onward, shortcuts.size * weight), "via"
            )

        route = "concat(rest, route)" if shortcuts.backwards else "concat(route, rest)"
        carried = {"route": [f"{route} AS route"], "value": ["value"], None: []}[
            self.carried
        ]
        longer = joined.selectExpr(
            "source", "end AS node", "depth + length AS depth", *carried
        )
        shortest = min_depth_per_key(
            known.unionByName(self._onward(longer)), carried=self.carried
        )
        is_small = routes <= MAX_BROADCAST_ROWS.of(known)
        self._store(shortest.filter(f"depth > {covered}"), is_small, in_addition=True)
        return True

    def drop_unreachable_links(self, starts: DataFrame) -> None:
        """Peel off the links that neither a start nor another link leads to, while that pays."""
        before = inf
        while self.path_count < before * _PEEL_REPEAT_THRESHOLD:
            before = self.path_count
            reached = starts.union(self.paths.select("node")).distinct()
            self._store(self.paths.join(reached, "source", "left_semi"), is_small=False)

    def _estimate_routes(self, shortcuts: _Shortcuts) -> tuple[float, float]:
        """High estimates of a pass's routes: in all, and at the busiest crowded node."""
        arriving = self._arriving
        leaving = shortcuts.leaving
        routes = min(arriving @ leaving, self._frontier_size * leaving.max())
        if self._tallied and shortcuts.tallied:
            routes = min(routes, estimate_join_rows(arriving, leaving))
            arriving = estimate_max_key_counts(arriving)
            leaving = estimate_max_key_counts(leaving)
        is_crowded = leaving > MAX_JOIN_FANOUT.of(self.paths)
        return routes, (arriving * leaving * is_crowded).max()

    def _onward(self, paths: DataFrame) -> DataFrame:
        return paths.filter(
            "node IS NOT NULL" if self._may_return else "source <> node"
        )

    def _store(
        self, paths: DataFrame, is_small: bool, in_addition: bool = False
    ) -> None:
        is_longest = f"depth = double('{self.depth}')"
        measures = {"longest": F.expr(f"count_if({is_longest})")}
        if tallied := is_small or can_collect_sketches(paths):
            measures |= {end: count_min_sketch_agg(end) for end in ("source", "node")}
            measures["arriving"] = count_min_sketch_agg("node", is_longest)
        paths, measured = checkpoint_with_metrics(paths, **measures)
        count, self._frontier_size = measured["rows"], measured["longest"]
        leaving, ending = (
            decode_sketch_counts(measured.get(end), count) for end in ("source", "node")
        )
        self._arriving = decode_sketch_counts(
            measured.get("arriving"), self._frontier_size
        )
        self._newest, self._tallied = paths, tallied and (
            not in_addition or self._tallied
        )
        if in_addition:
            count += self.path_count
            cores = paths.sparkSession.sparkContext.defaultParallelism
            paths = self.paths.unionByName(paths).coalesce(
                max(cores, 2, count // _PATHS_PER_TASK)
            )
            leaving = self.leaving + leaving
            ending = self.ending + ending
        self.paths, self.path_count, self.leaving, self.ending = (
            paths,
            count,
            leaving,
            ending,
        )


def _count_routes(frontier: DataFrame, shortcuts: _Shortcuts) -> list[float]:
    """How many routes joining would give, in all and at the busiest node."""
    ends = frontier.selectExpr("node AS via", "1 AS arrives", "0 AS leaves")
    ends = ends.union(shortcuts.paths.selectExpr("via", "0", "1")).groupBy("via")
    nodes = ends.agg(F.expr("double(sum(arrives)) * sum(leaves) AS routes"))
    return [
        count or 0 for count in nodes.selectExpr("sum(routes)", "max(routes)").first()
    ]
