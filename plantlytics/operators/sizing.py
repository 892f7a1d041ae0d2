"""Size checks that select an operator's execution strategy without affecting its results."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlytics.operators.lineage import checkpoint_with_metrics


@dataclass(frozen=True)
class ConfigurableLimit:
    """A row limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured for the DataFrame's session."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


MAX_BROADCAST_ROWS = ConfigurableLimit("spark.plantlytics.broadcastRows", 500_000)
"""Maximum row count for broadcasting a table of IDs and numbers."""

MAX_GROUP_ROWS = ConfigurableLimit("spark.plantlytics.groupRows", 100_000)
"""Maximum rows per key to sort in a single task."""

MAX_JOIN_FANOUT = ConfigurableLimit("spark.plantlytics.joinPartners", 1000)
"""Maximum rows per key that a many-to-many join matches to one row in a single task."""

_SAMPLES_AT_THRESHOLD = 200
_STORED_BYTES_PER_ROW = 32
_FEW_PARTITIONS = 64
_SKETCH_WIDTH = 1 << 13
_MAX_SKETCH_TASKS = 256
_STANDARD_ERRORS = 4


def broadcast_within_limit(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit; otherwise joins shuffle."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS.of(df) else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and count a derived DataFrame, and add a broadcast hint if it is small.

    The planner overestimates join output, and would shuffle an entire fact table before detecting
    that the other side is small.
    """
    df, metrics = checkpoint_with_metrics(df)
    return broadcast_within_limit(df, metrics["rows"])


def is_estimated_small(df: DataFrame, limit: ConfigurableLimit) -> bool:
    """Return whether the planner's size estimate is too small to justify profiling the data."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return _estimated_bytes(plan) <= limit.of(df) * _STORED_BYTES_PER_ROW


def has_small_inputs(df: DataFrame, limit: ConfigurableLimit) -> bool:
    """Return whether every leaf relation in the plan appears small, regardless of later joins.

    Size estimates for checkpoints are unreliable, so their partition count is used instead.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        (
            leaf.rdd().getNumPartitions() <= _FEW_PARTITIONS
            if leaf.nodeName() == "LogicalRDD"
            else _estimated_bytes(leaf) <= limit.of(df) * _STORED_BYTES_PER_ROW
        )
        for leaf in map(leaves.apply, range(leaves.size()))
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], limit: ConfigurableLimit
) -> DataFrame | None:
    """Return the keys whose row count (``_key_rows``) exceeds the limit, or None if none do.

    Counts are estimated from a sample, so a key near the limit may be classified either way. The
    result is checkpointed so that all consumers see the same set of skewed keys.
    """
    if is_estimated_small(df, limit):
        return None
    max_rows = limit.of(df)
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / max_rows)
    sample = df.select(*keys).sample(fraction, seed=0)
    key_counts = sample.groupBy(*keys).agg(
        F.ceil(F.count("*") / fraction).alias("_key_rows")
    )
    skewed_keys, metrics = checkpoint_with_metrics(
        key_counts.filter(F.col("_key_rows") > max_rows)
    )
    return (
        broadcast_within_limit(skewed_keys, metrics["rows"])
        if metrics["rows"]
        else None
    )


def count_min_sketch_agg(key: str, condition: str = "true") -> Column:
    """Aggregate ``key`` into a count-min sketch of depth 1, read by ``decode_sketch_counts``."""
    key_hash = f"if({condition}, xxhash64({key}), NULL)"
    return F.expr(f"count_min_sketch({key_hash}, {2 / _SKETCH_WIDTH}d, 0.5d, 0)")


def can_collect_sketches(df: DataFrame) -> bool:
    """Return whether a shuffle has few enough tasks to collect their sketches on the driver."""
    return (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= _MAX_SKETCH_TASKS
    )


def decode_sketch_counts(sketch: bytes | None, row_count: int) -> np.ndarray:
    """Decode a serialized count-min sketch into its bucket counts.

    A key hashes to the same bucket in every sketch, and that bucket is an upper bound on its row
    count. Without a sketch, every bucket is set to ``row_count``, the only known upper bound.
    """
    if sketch is None:
        return np.full(_SKETCH_WIDTH, float(row_count))
    return np.frombuffer(sketch[-8 * _SKETCH_WIDTH :], ">i8").astype(float)


def estimate_max_key_counts(bucket_counts: np.ndarray) -> np.ndarray:
    """Estimate each bucket's largest per-key row count by subtracting the minimum bucket count."""
    return bucket_counts - bucket_counts.min()


def estimate_join_rows(left: np.ndarray, right: np.ndarray) -> float:
    """Estimate an upper bound on join cardinality from the sketch counts of both join keys.

    Hash collisions fill all buckets evenly, so only deviations from the mean indicate matches.
    Unlike the raw dot product, this stays accurate regardless of the number of distinct keys.
    """
    left = left - left.mean()
    right = right - right.mean()
    return left @ right + _STANDARD_ERRORS * np.sqrt(
        (left @ left) * (right @ right) / len(left)
    )


def _estimated_bytes(plan) -> float:
    # Estimates multiply with every join and can exceed Python's digit limit for parsing an int.
    size, unit = re.match(
        r"sizeInBytes=(\S+) (\w)", plan.stats().simpleString()
    ).groups()
    return float(size) * 1024 ** "BKMGTPE".index(unit)
