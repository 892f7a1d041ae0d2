"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlytics.functions.columns import all_of, any_of
from plantlytics.operators.lineage import checkpoint_with_metrics
from plantlytics.operators.sizing import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    MAX_JOIN_FANOUT,
    find_skewed_keys,
    is_estimated_small,
)

_MAX_RANGES = 64


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that has one row per key, using null-safe equality.

    Also use this to join an aggregate back to its input rows. A plain join would run in the
    aggregation's stage, where adaptive query execution (AQE) cannot split a skewed key. The
    null-safe condition puts the join in a separate stage, where it can.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Drop rows with no match in ``filter_keys`` when doing so avoids shuffling them.

    The filter applies only if ``rows`` is large and the keys are small enough to broadcast.
    Otherwise all rows are returned, so this must not be the only filter.
    """
    if is_estimated_small(rows, MAX_GROUP_ROWS):
        return rows
    keys, metrics = checkpoint_with_metrics(filter_keys.distinct())
    if metrics["rows"] > MAX_BROADCAST_ROWS.of(rows):
        return rows
    return join_lookup(rows, F.broadcast(keys), keys.columns, "left_semi")


def build_id_range_filter(ids: DataFrame, column: str) -> Column:
    """Build a predicate from a few literal ranges that together cover all the given ids.

    Applied before a join, it is pushed down so the scan can skip Parquet files and row groups using
    their statistics. Ids mostly increase over time, so a batch of recent ids with a few late
    arrivals skips most of the historical data.
    """
    key = F.col(column)
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return key.isNull()
    shift_bits = ((max_id - min_id) // _MAX_RANGES).bit_length()
    ranges = ids.groupBy(F.shiftright(key, shift_bits)).agg(F.min(key), F.max(key))
    range_predicates = [
        key.between(low, high) for _, low, high in ranges.dropna().collect()
    ]
    return any_of([key.isNull(), *range_predicates])


def build_unique_key_lookup(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return ``value_col`` for each non-null key that occurs once; duplicate keys are excluded."""
    return (
        df.filter(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.min(value_col).alias(value_col), F.count("*").alias("_matches"))
        .filter("_matches = 1")
        .drop("_matches")
    )


def fan_out_join(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys.

    AQE detects skew by input size, so a key with modest inputs but a huge output stays in one task.
    For each skewed key, this hashes ``partners`` into shards and replicates ``rows`` across all of
    those shards.
    """
    skewed_keys = find_skewed_keys(partners, keys, MAX_JOIN_FANOUT)
    if skewed_keys is None:
        return rows.join(partners, list(keys))
    num_shards = F.coalesce(
        F.ceil(F.col("_key_rows") / MAX_JOIN_FANOUT.of(rows)), F.lit(1)
    )
    salted = join_lookup(partners, skewed_keys, keys).select(
        *partners.columns,
        F.pmod(F.xxhash64(*partners.columns), num_shards).alias("_shard"),
    )
    replicated = join_lookup(rows, skewed_keys, keys).select(
        *rows.columns, F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("_shard")
    )
    # Fix the partition count on both sides so it holds whichever side the planner considers small.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*keys, "_shard"]
    replicated, salted = (
        df.repartition(num_partitions, *salted_keys) for df in (replicated, salted)
    )
    return replicated.join(salted, salted_keys).drop("_shard")
