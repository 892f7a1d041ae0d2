"""Find connected components of similar texts in pigeonhole buckets without enumerating pairs.

Buckets with the same representative text form a logical partition (the ``room`` column), so a
member is shuffled once for all of them. Each partition is split into blocks of bounded size, and a
task compares the texts in a *tile* of one or two blocks. It skips pairs that are already connected
and returns only the edges that merged two components.

The first pass compares within blocks, which resolves a near-duplicate group of any size in linear
time. Cross-block comparisons are limited to texts that could still connect two components.
"""

from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlytics.llm.arrays import flatten_lists
from plantlytics.llm.clusters import find_clusters
from plantlytics.llm.frames import checkpoint_and_coalesce
from plantlytics.llm.parity_sketch import SimilarityConfig
from plantlytics.operators.joins import join_lookup
from plantlytics.operators.lineage import materialize_to_parquet
from plantlytics.operators.sizing import broadcast_if_small, broadcast_within_limit

_BLOCK_SHINGLES = 100_000
# Short texts count as this many shingles, which also bounds the number of texts per block.
_MIN_SHINGLES = 128
# Run the final cross-block pass if it replicates a text to at most this many tiles on average.
_TILES_PER_MEMBER = 4


def find_similar_groups(
    members: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for texts that are similar to another text in a shared bucket.

    ``members`` has columns ``(key, band, node, own)``. ``own`` counts a text's unshared segments;
    lower is more representative. ``sketches`` holds each node's ``shingles`` and ``sketches``.
    """
    sizes = sketches.selectExpr("node", "size(shingles) AS size")
    primary_partitions = (
        _assign_partitions(members).groupBy("node").agg(F.min("room").alias("room"))
    )
    assignments = (
        primary_partitions.union(primary_partitions.select("room.node", "room"))
        .distinct()
        .join(sizes, "node")
    )
    assignments, _ = checkpoint_and_coalesce(
        assignments.selectExpr("*", "node AS component", "true AS is_outsider")
    )
    assignments, _ = _with_block_counts(assignments)
    edges = _links_in_tiles(assignments, _within_block_tiles(0), sketches, similarity)
    prev_tile_count = inf
    for iteration in count(1):
        groups = materialize_to_parquet(find_clusters(edges))
        members = _get_unresolved_members(members, groups, sketches, similarity)
        assignments, remaining = _with_block_counts(_get_partition_members(members))
        if not remaining["rows"]:
            return groups
        # Rehashing into new blocks only pays off while each pass halves the remaining work.
        if (
            remaining["tiles"] <= _TILES_PER_MEMBER * remaining["rows"]
            or remaining["tiles"] > prev_tile_count / 2
        ):
            edges = _links_in_tiles(
                assignments, _cross_block_tiles(), sketches, similarity
            )
            return find_clusters(edges.union(groups))
        edges = _links_in_tiles(
            assignments, _within_block_tiles(iteration), sketches, similarity
        ).union(groups)
        prev_tile_count = remaining["tiles"]


def _assign_partitions(members: DataFrame) -> DataFrame:
    """Add each bucket's partition key, ``room``.

    The key is the most representative text sharing any bucket with this bucket's representative.
    """
    representatives = members.groupBy("key").agg(
        F.min(F.struct("own", "node", "band")).alias("typical")
    )
    representatives = broadcast_if_small(representatives)
    by_member = members.join(representatives, "key").groupBy(
        F.struct("own", "node", "band").alias("typical")
    )
    partitions = by_member.agg(F.min("typical").alias("room")).join(
        representatives, "typical"
    )
    return members.join(broadcast_if_small(partitions.drop("typical")), "key")


def _get_unresolved_members(
    members: DataFrame,
    groups: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return bucket members that could still connect groups, with ``component`` and ``size``."""
    members = members.select("key", "band", "node", "own").join(groups, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    is_mixed = F.expr("min(component) < max(component) AS is_mixed")
    mixed_buckets = broadcast_if_small(
        members.groupBy("key").agg(is_mixed).filter("is_mixed")
    )
    members, _ = checkpoint_and_coalesce(
        join_lookup(members, mixed_buckets, ["key"], "left_semi")
    )

    nodes = members.select("node", "component").distinct()
    members = members.join(
        broadcast_if_small(_compute_slack(nodes, sketches, similarity)), "node"
    )
    mixed_buckets = (
        members.groupBy("key")
        .agg(is_mixed, F.max("slack").alias("most"))
        .filter("is_mixed")
    )
    members = join_lookup(members, broadcast_if_small(mixed_buckets), ["key"], "inner")
    return checkpoint_and_coalesce(
        members.filter("slack + most >= 0").drop("slack", "most", "is_mixed")
    )[0]


def _compute_slack(
    nodes: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, size, slack)`` for nodes that share enough shingles with other components.

    A shingle found in only one component of ``nodes`` is always in the symmetric difference with a
    node from another. Slack is the node's share of the allowed difference after deducting these
    shingles, so two nodes can be similar only if their slacks sum to at least 0.
    """
    shingles = sketches.join(broadcast_if_small(nodes), "node").selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS is_spread")
    )
    percent = similarity.percent
    size = F.col("size")
    overlap = F.col("count")
    slack = size * (100 - percent) - (size - overlap) * (100 + percent)
    return (
        join_lookup(
            shingles,
            broadcast_if_small(shingle_flags.filter("is_spread")),
            ["shingle"],
            "left_semi",
        )
        .groupBy("node", "size")
        .count()
        .filter(100 * overlap >= percent * size)
        .select("node", "size", slack.alias("slack"))
    )


def _get_partition_members(members: DataFrame) -> DataFrame:
    """Return one row per partition and node, flagging nodes outside its largest component."""
    assignments = _assign_partitions(members).select(
        "room", "node", "component", "size"
    )
    assignments, _ = checkpoint_and_coalesce(assignments.distinct())
    component_sizes = assignments.groupBy("room", "component").count()
    largest = component_sizes.groupBy("room").agg(
        F.max_by("component", "count").alias("largest")
    )
    assignments = join_lookup(assignments, broadcast_if_small(largest), ["room"])
    return assignments.withColumn("is_outsider", F.expr("component <> largest"))


def _with_block_counts(seats: DataFrame) -> tuple[DataFrame, dict]:
    """Add block counts to the partition assignments in ``seats``; also return row and tile totals.

    ``blocks`` covers the whole partition, and ``outer_blocks`` only its ``is_outsider`` rows.
    """
    block_fraction = F.greatest("size", F.lit(_MIN_SHINGLES)) / _BLOCK_SHINGLES
    block_counts = seats.groupBy("room").agg(
        F.ceil(F.sum(block_fraction)).alias("blocks"),
        F.ceil(F.sum(F.when(F.col("is_outsider"), block_fraction))).alias(
            "outer_blocks"
        ),
    )
    seats = join_lookup(
        seats,
        broadcast_if_small(block_counts.filter("outer_blocks > 0")),
        ["room"],
        "inner",
    )
    seats, stats = checkpoint_and_coalesce(
        seats, tiles=F.expr("sum(outer_blocks + if(is_outsider, blocks, 0))")
    )
    return broadcast_within_limit(seats, stats["rows"]), stats


def _build_tile(
    outer_block: Column, block: Column, asks: bool, answers: bool
) -> Column:
    fields = {
        "outer_block": outer_block,
        "block": block,
        "asks": asks,
        "answers": answers,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _within_block_tiles(seed: int) -> Column:
    """Build one tile per block, adding the partition's representative to each to connect them."""
    assigned_block = F.array(F.pmod(F.xxhash64(F.lit(seed), "node"), "blocks"))
    blocks = F.when(
        F.expr("node = room.node"), F.expr("sequence(0, blocks - 1)")
    ).otherwise(assigned_block)
    return F.transform(blocks, lambda block: _build_tile(block, block, True, True))


def _cross_block_tiles() -> Column:
    """Build tiles pairing each block of ``is_outsider`` rows with each block of the partition."""
    outer_block, assigned_block = (
        F.pmod(F.xxhash64("node"), count_col)
        for count_col in ("outer_blocks", "blocks")
    )
    probe_blocks = F.expr("if(is_outsider, sequence(0, blocks - 1), array())")
    return F.concat(
        F.transform(
            F.expr("sequence(0, outer_blocks - 1)"),
            lambda n: _build_tile(n, assigned_block, False, True),
        ),
        F.transform(
            probe_blocks, lambda block: _build_tile(outer_block, block, True, False)
        ),
    )


def _links_in_tiles(
    seats: DataFrame, tiles: Column, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough ``(source, node)`` component edges to connect each tile's similar texts."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(
            _find_spanning_edges(tile.combine_chunks(), similarity), np.int64
        )
        return pa.table(list(edges.reshape(-1, 2).T), ["source", "node"])

    bits = F.expr("filter(sketches, sketch -> sketch.band = room.band)[0].bits AS bits")
    return (
        sketches.join(seats, "node")
        .select("room", "component", "shingles", bits, F.inline(tiles))
        .groupBy(F.xxhash64("room.node", "outer_block", "block"), "room.band")
        .applyInArrow(find_tile_edges, "source long, node long")
    )


def _find_spanning_edges(
    tile: pa.Table, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    offsets, shingles = flatten_lists(tile["shingles"].chunk(0))
    sets = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    bits = (
        flatten_lists(tile["bits"].chunk(0))[1].view(np.uint64).reshape(len(tile), -1)
    )
    groups = tile["component"].to_numpy().copy()
    is_candidate = tile["answers"].to_numpy().copy()
    percent, edges = similarity.percent, []
    for probe in np.flatnonzero(tile["asks"].to_numpy()):
        is_candidate[probe] = False
        candidates = np.flatnonzero(is_candidate & (groups != groups[probe]))
        hamming = np.bitwise_count(bits[candidates] ^ bits[probe]).sum(axis=1)
        is_close = hamming <= similarity.most_different(sizes[probe], sizes[candidates])
        for candidate in candidates[is_close][np.argsort(hamming[is_close])]:
            if groups[candidate] != groups[probe]:
                overlap = len(
                    np.intersect1d(sets[probe], sets[candidate], assume_unique=True)
                )
                if (100 + percent) * overlap >= percent * (
                    sizes[probe] + sizes[candidate]
                ):
                    edges.append((groups[probe], groups[candidate]))
                    groups[groups == groups[candidate]] = groups[probe]
    return edges
