"""Temporal joins: as-of joins and nearest-event joins.

Both avoid joining a row to every event with the same key. Rows and events are unioned into one
timeline per key, and running aggregates find the events adjacent to each row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlytics.functions.columns import ColumnOrName, as_column, all_not_null
from plantlytics.operators.joins import join_lookup, union_all
from plantlytics.operators.lineage import checkpoint
from plantlytics.operators.running import (
    Scan,
    max_after,
    max_before,
    with_running_aggregates,
)


def as_of_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: ColumnOrName
) -> DataFrame:
    """Add an ``event`` struct with the latest event for the row's key at or before ``time_col``.

    ``events`` must contain the join keys and ``time``. Ties are broken by the greatest values of
    its remaining columns. All input rows are kept; a null key or time matches no event.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, "time")]
    events = events.select(
        *keys, "time", F.struct("time", *payload_cols).alias("_event")
    )
    return _scan_timeline(df, events, keys, time_col, event=max_before("_event"))


def nearest_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: ColumnOrName
) -> DataFrame:
    """Add the ``value`` and ``distance`` of the nearest event for each row's key.

    Times must be integers. Ties are broken by the greatest value. Rows with no matching event
    are dropped.
    """
    events = events.select(*keys, "time", F.struct("time", "value").alias("_event"))
    negated_time_event = F.col("_event").withField("time", -F.col("_event.time"))
    neighbours = _scan_timeline(
        df,
        events,
        keys,
        time_col,
        _before=max_before("_event"),
        _after=max_after(negated_time_event),
    )
    # Replace each candidate's time with its negated distance, so the greater struct is the nearer.
    nearest = F.greatest(
        F.col("_before").withField("time", F.col("_before.time") - as_column(time_col)),
        F.col("_after").withField("time", F.col("_after.time") + as_column(time_col)),
    )
    return neighbours.filter(nearest.isNotNull()).select(
        *df.columns,
        nearest["value"].alias("value"),
        (-nearest["time"]).alias("distance"),
    )


def find_nearest_linked_events(
    df: DataFrame, links: DataFrame, events: DataFrame
) -> DataFrame:
    """Find candidates for the nearest event across all nodes linked to each row's source.

    The schemas are ``(id, source, time)`` for ``df``, ``(source, node, depth)`` for ``links`` and
    ``(node, time, value)`` for ``events``. The result ``(id, depth, value, distance)`` includes the
    nearest event for each row and depth.

    A common part has many rows and many links; a popular machine has many links and many events.
    Replicating either side across all links would be quadratic in one of these cases, so each link
    replicates its smaller side to the larger side's timeline.
    """
    df = df.filter(all_not_null("source", "time"))
    events = events.filter(all_not_null("node", "time"))
    row_counts = df.groupBy("source").agg(F.count("*").alias("_rows"))
    event_counts = events.groupBy("node").agg(F.count("*").alias("_events"))
    links_with_counts = join_lookup(
        join_lookup(links, row_counts, ["source"], "inner"),
        event_counts,
        ["node"],
        "inner",
    )
    timeline_key = F.when(
        F.expr("_rows <= _events"), F.concat_ws(" ", F.lit("node"), "node")
    ).otherwise(F.concat_ws(" ", F.lit("source"), "source", "depth"))
    keyed_links = checkpoint(
        links_with_counts.select(
            "source", "node", "depth", timeline_key.alias("timeline")
        )
    )

    timeline_rows = df.join(
        keyed_links.select("source", "depth", "timeline").distinct(), "source"
    )
    timeline_events = events.join(
        keyed_links.select("node", "timeline").distinct(), "node"
    )
    combined_df = checkpoint(union_all(timeline_rows, timeline_events))
    timeline_rows, timeline_events = (
        combined_df.filter(all_not_null(key)) for key in ("source", "node")
    )
    nearest = nearest_join(
        timeline_rows.select("id", "depth", "timeline", "time"),
        timeline_events,
        ["timeline"],
        "time",
    )
    return nearest.select("id", "depth", "value", "distance")


def find_unresolved_sources(
    df: DataFrame, links: DataFrame, events: DataFrame, tolerance: int
) -> DataFrame:
    """Return the ``source`` of rows not yet guaranteed a linked event within ``tolerance``.

    Inputs are the same as for ``find_nearest_linked_events``. Time is split into buckets of width
    ``tolerance + 1``, each checked independently, so an outlier row does not prolong the search for
    other sources.
    """

    def get_bucket_bounds(input_df: DataFrame, key: str) -> DataFrame:
        bucket = F.expr(
            f"(time - pmod(time, {tolerance + 1})) div {tolerance + 1} AS stretch"
        )
        return (
            input_df.filter(all_not_null("time"))
            .groupBy(key, bucket)
            .agg(F.min("time"), F.max("time"))
        )

    source_buckets = get_bucket_bounds(df, "source").toDF(
        "source", "stretch", "earliest", "latest"
    )
    event_buckets = get_bucket_bounds(events, "node").toDF(
        "node", "stretch", "first", "last"
    )
    event_buckets = event_buckets.withColumn(
        "stretch", F.expr("explode(sequence(stretch - 1, stretch + 1))")
    )
    resolved_buckets = (
        source_buckets.join(links, "source")
        .join(event_buckets, ["node", "stretch"])
        .filter(f"first - {tolerance} <= earliest AND latest <= last + {tolerance}")
    )
    return source_buckets.join(
        resolved_buckets, ["source", "stretch"], "left_anti"
    ).select("source")


def _scan_timeline(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: ColumnOrName,
    **scans: Scan,
) -> DataFrame:
    """Run the scans over the ``_event`` structs around each row. Events sort first on time ties."""
    timeline = union_all(
        df.withColumns({"_at": as_column(time_col), "_is_row": F.lit(True)}),
        events.filter(all_not_null(*keys, "time")).selectExpr(
            *keys, "time AS _at", "false AS _is_row", "_event"
        ),
    )
    # The hash tiebreaker lets range partitioning split rows that share a timestamp.
    timeline = timeline.withColumn("_spread", F.xxhash64(*timeline.columns))
    scanned_df = with_running_aggregates(
        timeline, keys, ["_at", "_is_row", "_spread"], **scans
    )
    return scanned_df.filter("_is_row").select(*df.columns, *scans)
