"""Shard rows using a consistent hash ring with virtual nodes and bounded loads.

A row maps to the first virtual node clockwise from its key's hash. If that node's shard is full,
the row overflows clockwise to the first shard with spare capacity (Mirrokni, Thorup and
Zadimoghaddam, "Consistent Hashing with Bounded Loads", 2018). This guarantees balance, and adding
a shard or new rows reassigns few existing rows.

All rows on the arc between two nodes share the same probe sequence. Overflow is therefore planned
from one count per arc, and each row looks up its assignment by its rank on the ring.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.llm.arrays import lengths_to_offsets, scrambled
from plantlytics.llm.frames import hash_range_id, make_temp_column_names, with_offset
from plantlytics.operators.lineage import checkpoint_with_metrics
from plantlytics.operators.sizing import broadcast_within_limit
from plantlytics.sources.tables import Location


class ShardRanges(NamedTuple):
    """Contiguous row ranges in ring order, each with its starting rank, shard and first slot."""

    first_rank: np.ndarray
    shard: np.ndarray
    first_slot: np.ndarray


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of ``shards`` shards with ``virtual_nodes`` nodes each.

    A shard may exceed the mean row count by the fraction ``slack``. With no slack, row counts
    differ by at most one; with slack, fewer rows are reassigned when shards or rows are added.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and a slack of 0 or more"
            )

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the virtual node positions in ascending order, and the shard of each node."""
        shards, replicas = np.divmod(
            np.arange(self.shards * self.virtual_nodes), self.virtual_nodes
        )
        positions = scrambled(((shards + 1) << 32 | replicas).astype(np.uint64)).view(
            np.int64
        )
        order = np.argsort(positions)
        return positions[order], shards[order]

    def capacities(self, num_rows: int) -> np.ndarray:
        """Return the maximum row count for each shard."""
        if self.slack:
            return np.full(self.shards, ceil(num_rows * (1 + self.slack) / self.shards))
        return num_rows // self.shards + (
            np.arange(self.shards) < num_rows % self.shards
        )

    def flows(self, arc_counts: np.ndarray) -> ShardRanges:
        """Assign row ranges to shards, given the row count on the arc before each node.

        A shard without enough capacity accepts the same fraction from each incoming arc. Every
        iteration but the last fills a shard, so there are at most as many iterations as shards.
        """
        _, node_shards = self.nodes()
        pending = arc_counts.copy()
        capacities = self.capacities(int(arc_counts.sum()))
        loads = np.zeros_like(capacities)
        assignments = [np.empty((4, 0), np.int64)]
        while len(arcs := np.flatnonzero(pending)):
            available_nodes = np.flatnonzero((loads < capacities)[node_shards])
            target_shards = node_shards[
                available_nodes[
                    np.searchsorted(available_nodes, arcs) % len(available_nodes)
                ]
            ]
            for shard in np.unique(target_shards):
                shard_arcs = arcs[target_shards == shard]
                slots = lengths_to_offsets(pending[shard_arcs])
                if (free_capacity := int(capacities[shard] - loads[shard])) < slots[-1]:
                    slots = (
                        slots.astype(object) * free_capacity // int(slots[-1])
                    ).astype(np.int64)
                range_sizes = np.diff(slots)
                ranges = [
                    shard_arcs,
                    range_sizes,
                    np.full(len(shard_arcs), shard),
                    loads[shard] + slots[:-1],
                ]
                assignments.append(np.stack(ranges)[:, range_sizes > 0])
                pending[shard_arcs] -= range_sizes
                loads[shard] += slots[-1]
        ranges = np.concatenate(assignments, axis=1)
        _, range_sizes, shards, first_slots = ranges[
            :, np.argsort(ranges[0], kind="stable")
        ]
        return ShardRanges(
            lengths_to_offsets(range_sizes)[:-1], shards.astype(np.int32), first_slots
        )


def assign_shards(df: DataFrame, keys: Sequence[str], ring: HashRing) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Null is treated as a regular key. Rows with equal keys are adjacent on the ring, in unspecified
    order, and overflow like any other rows. The result is deterministic regardless of partitioning.
    """
    node_positions, _ = ring.nodes()
    key_hash = F.xxhash64(*keys)
    range_key = hash_range_id(df, key_hash)

    @F.arrow_udf("long")
    def find_arc(hashes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(node_positions, hashes.to_numpy()))

    counts_df = df.select(find_arc(key_hash).alias("arc"), range_key.alias("key"))
    counts_df, stats = checkpoint_with_metrics(counts_df.groupBy("arc", "key").count())
    arc_counts = np.zeros(len(node_positions) + 1, np.int64)
    for arc, count in counts_df.groupBy("arc").sum("count").collect():
        arc_counts[arc] = count
    # Rows past the last node wrap around to the start of the first node's arc.
    num_wrapped = arc_counts[-1]
    num_rows = arc_counts.sum()
    arc_counts[0] += num_wrapped
    shard_ranges = ring.flows(arc_counts[:-1])

    @F.arrow_udf("struct<shard: int, slot: long>")
    def find_shard_and_slot(offsets: pa.Array) -> pa.Array:
        ranks = (offsets.to_numpy() + num_wrapped) % num_rows
        range_index = np.searchsorted(shard_ranges.first_rank, ranks, side="right") - 1
        slots = (
            shard_ranges.first_slot[range_index]
            + ranks
            - shard_ranges.first_rank[range_index]
        )
        return pa.StructArray.from_arrays(
            [shard_ranges.shard[range_index], slots], ["shard", "slot"]
        )

    ranges_df = counts_df.groupBy("key").agg(F.sum("count").alias("rows"))
    start = F.sum("rows").over(Window.orderBy("key")) - F.col("rows")
    ranges_df = broadcast_within_limit(
        ranges_df.select("key", start.alias("start")), stats["rows"]
    )
    [temp_col] = make_temp_column_names(df, "place")
    return (
        with_offset(
            df, range_key, [key_hash, *map(F.col, keys)], F.lit(1), ranges_df, temp_col
        )
        .withColumn(temp_col, find_shard_and_slot(F.col(temp_col)["offset"]))
        .withColumns({name: F.col(temp_col)[name] for name in ("shard", "slot")})
        .drop(temp_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: Location) -> None:
    """Write rows as Parquet to new ``shard=N`` partition directories, with files in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(output_dir))
