"""Test the window, temporal and interval operators against brute-force Python implementations."""

import math
import random
from datetime import timedelta
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from plantlytics.operators.intervals import (
    aggregate_covering_intervals,
    find_overlaps,
    with_incremental_coverage,
)
from plantlytics.operators.ranking import exact_quantiles, first_per_group
from plantlytics.operators.running import (
    max_before,
    with_running_aggregates,
    sum_after,
    sum_before,
    with_next_row,
)
from plantlytics.operators.sizing import MAX_GROUP_ROWS
from plantlytics.operators.temporal import (
    as_of_join,
    nearest_join,
    find_nearest_linked_events,
    find_unresolved_sources,
)
from plantlytics.operators.validity import Timeline, resolve_versions
from tests.support import (
    parse_timestamp,
    collect_sorted_rows,
    create_session_with_settings,
)


def make_skewed_rows(seed, count=120, keys=(1, 1, 1, 1, 2, 2, None)):
    """Generate ``(id, key, time)`` rows with one hot key, some rare keys and many ties."""
    rng = random.Random(seed)
    return [
        (row_id, rng.choice([*keys, 100 + row_id % 9]), rng.randint(-12, 12))
        for row_id in rng.sample(range(count), count)
    ]


def make_df(spark, rows, columns="id key time"):
    schema = ", ".join(f"{name} bigint" for name in columns.split())
    return spark.createDataFrame(rows, schema).coalesce(2)


def make_intervals(seed):
    rng = random.Random(seed)
    lengths = [1, 1, 2, 3, 8, 21, 2**40]
    return [
        (row_id, key, start, start + rng.choice(lengths))
        for row_id, key, start in make_skewed_rows(seed, 70, keys=(1, 1, 2))
    ]


def test_running_aggregates(either_session):
    rows = make_skewed_rows(1)
    scale_factor = Decimal("0.000000001")
    result_df = with_running_aggregates(
        make_df(either_session, rows).withColumn(
            "amount", (F.col("id") * scale_factor).cast("decimal(24,9)")
        ),
        ["key"],
        ["time", "id"],
        before=sum_before("amount"),
        after=sum_after("id"),
        highest=max_before("id"),
    )

    def compute_expected(row_id, key, time):
        group_rows = [(t, n) for n, k, t in rows if k == key]
        preceding_ids = [n for t, n in group_rows if (t, n) < (time, row_id)]
        following_ids = [n for t, n in group_rows if (t, n) > (time, row_id)]
        return (
            row_id,
            sum(preceding_ids) * scale_factor,
            sum(following_ids),
            max(preceding_ids, default=None),
        )

    assert collect_sorted_rows(result_df, "id", "before", "after", "highest") == sorted(
        compute_expected(*row) for row in rows
    )


def test_running_aggregate_within_subgroups(either_session):
    rows = [
        (row_id, key, time, row_id % 3 or None)
        for row_id, key, time in make_skewed_rows(15)
    ]
    count_before = sum_before(F.lit(1)).within("part")
    result_df = with_running_aggregates(
        make_df(either_session, rows, "id key time part"),
        ["key"],
        ["time", "id"],
        place=count_before,
    )
    assert collect_sorted_rows(result_df, "id", "place") == sorted(
        (
            row_id,
            sum(
                (k, p) == (key, part) and (t, n) < (time, row_id) for n, k, t, p in rows
            ),
        )
        for row_id, key, time, part in rows
    )


def test_hot_key_with_tied_times_is_distributed_across_partitions(spark):
    session = create_session_with_settings(
        spark,
        {
            MAX_GROUP_ROWS.setting: 1000,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    df = session.range(30_000).selectExpr(
        "id", "if(id < 20000, -1, id) AS key", "0 AS time"
    )
    result_df = with_next_row(df, ["key"], ["time", "id"])
    partition_stats_df = result_df.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("rows"), F.expr("count_if(next.id = id + 1) AS linked")
    )
    max_partition_rows, linked_count = partition_stats_df.agg(
        F.max("rows"), F.sum("linked")
    ).first()
    assert linked_count == 19_999
    assert max_partition_rows < 8000


def test_running_aggregates_are_deterministic_after_shuffle_output_loss(pressed):
    df = pressed.range(3000).selectExpr("id", "id % 2 AS key")
    result_df = with_running_aggregates(df, ["key"], ["id"], place=sum_before(F.lit(1)))
    expected = [(row_id, row_id % 2, row_id // 2) for row_id in range(3000)]
    assert sorted(result_df.collect()) == expected

    tracker = pressed.sparkContext._jsc.sc().env().mapOutputTracker()
    tracker.removeOutputsOnExecutor(pressed.conf.get("spark.executor.id"))
    assert sorted(result_df.collect()) == expected


def test_exact_quantiles(either_session):
    rows = [*make_skewed_rows(2), (999, 1, None)]
    quantiles_df = exact_quantiles(
        make_df(either_session, rows), ["key"], "time", low=0.25, top=1.0
    )

    def compute_expected(key):
        values = sorted(time for _, k, time in rows if k == key and time is not None)
        return key, values[math.ceil(len(values) / 4) - 1], values[-1]

    assert set(collect_sorted_rows(quantiles_df)) == {
        compute_expected(key) for _, key, _ in rows
    }


def test_as_of_join(either_session):
    rows = [*make_skewed_rows(3), (999, 1, None)]
    events = [*make_skewed_rows(4, 40), (999, 1, None)]
    joined_df = as_of_join(
        make_df(either_session, rows), make_df(either_session, events), ["key"], "time"
    )

    def get_latest_event_id(key, time):
        candidates = [
            (t, n)
            for n, k, t in events
            if None not in (k, t, time) and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    assert collect_sorted_rows(joined_df, "id", "event.id") == sorted(
        (n, get_latest_event_id(k, t)) for n, k, t in rows
    )


def test_nearest_join(either_session):
    rows = make_skewed_rows(5)
    events = make_skewed_rows(6, 25)
    joined_df = nearest_join(
        make_df(either_session, rows),
        make_df(either_session, events, "value key time"),
        ["key"],
        "time",
    )
    nearest = {}
    for (row_id, key, time), (value, event_key, event_time) in product(rows, events):
        if key is not None and key == event_key:
            candidate = (-abs(time - event_time), value)
            nearest[row_id] = max(nearest.get(row_id, candidate), candidate)
    assert collect_sorted_rows(joined_df, "id", "value", "distance") == sorted(
        (row_id, value, -negated_distance)
        for row_id, (negated_distance, value) in nearest.items()
    )


def test_finds_nearest_linked_event_at_each_depth(either_session):
    rng = random.Random(7)
    rows = make_skewed_rows(7)
    events = make_skewed_rows(8)
    keys = [1, 2, *range(100, 109)]
    links = [
        (a, b, rng.randrange(3)) for a, b in product(keys, keys) if rng.random() < 0.4
    ]
    candidates_df = find_nearest_linked_events(
        make_df(either_session, rows, "id source time"),
        make_df(either_session, links, "source node depth"),
        make_df(either_session, events, "value node time"),
    )
    nearest = {}
    for (row_id, key, time), (source, node, depth) in product(rows, links):
        for value, _, event_time in (
            e for e in events if key == source and e[1] == node
        ):
            candidate = (-abs(time - event_time), value)
            nearest[row_id, depth] = max(
                nearest.get((row_id, depth), candidate), candidate
            )
    nearest_df = first_per_group(
        candidates_df, ["id", "depth"], ["distance", F.desc("value")]
    )
    assert collect_sorted_rows(nearest_df, "id", "depth", "value") == sorted(
        (*k, v[1]) for k, v in nearest.items()
    )


def test_resolved_sources_have_an_event_within_tolerance_of_every_row(spark):
    rng = random.Random(14)
    times = range(-10, 11)
    keys = range(-1, 200)
    events = [(key, rng.randint(-20, 20)) for key in keys for _ in range(key // 5)]
    events += [(-1, time) for time in times[::3]]
    df = make_df(spark, [*product(keys, (*times, None)), (500, -9999)], "source time")
    links_df = make_df(spark, [*zip(keys, keys), (500, -1)], "source node")
    unresolved_df = find_unresolved_sources(
        df, links_df, make_df(spark, events, "node time"), 3
    )
    resolved = {*keys, 500} - {
        source for (source,) in collect_sorted_rows(unresolved_df)
    }
    assert -1 in resolved and 500 not in resolved and len(resolved) > 20
    for key, time in product(resolved, times):
        assert any(k == key and abs(t - time) <= 3 for k, t in events)


def test_aggregate_covering_intervals(either_session):
    points = make_skewed_rows(9)
    intervals = [
        *make_intervals(10),
        (-1, 1, 5, 5),
        (-2, 1, 5, -5),
        (-3, 1, None, 9),
    ]
    covered_df = aggregate_covering_intervals(
        make_df(either_session, points, "id key at"),
        make_df(either_session, intervals, "value key start end"),
        ["key"],
    )
    min_values = {}
    for (row_id, key, point), (value, interval_key, start, end) in product(
        points, intervals
    ):
        if key == interval_key and start is not None and start <= point < end:
            min_values[row_id] = min(min_values.get(row_id, value), value)
    assert collect_sorted_rows(covered_df, "id", "value") == sorted(min_values.items())


def test_find_overlaps(either_session):
    intervals = make_intervals(11)
    overlaps_df = find_overlaps(
        make_df(either_session, intervals, "id key start end"), ["key"]
    )
    overlapping_ids = {
        row_id: [
            n
            for n, k, s, e in intervals
            if n != row_id and k == key and s < end and start < e
        ]
        for row_id, key, start, end in intervals
    }
    assert collect_sorted_rows(
        overlaps_df, "id", "overlap_count", "first_other"
    ) == sorted(
        (row_id, len(ids), min(ids)) for row_id, ids in overlapping_ids.items() if ids
    )


def test_incremental_coverage_sums_to_union_length(either_session):
    intervals = [interval for interval in make_intervals(12) if interval[3] < 100] + [
        (-1, 1, 90, 80),
        (-2, 1, 95, 95),
    ]
    coverage_df = with_incremental_coverage(
        make_df(either_session, intervals, "id key start end"), ["key"]
    )
    assert dict(coverage_df.groupBy("key").sum("newly_covered").collect()) == {
        key: len(
            {
                point
                for _, k, start, end in intervals
                if k == key
                for point in range(start, end)
            }
        )
        for _, key, _, _ in intervals
    }


def test_timeline_returns_valid_version_with_latest_start(either_session):
    rng = random.Random(13)
    timestamps = [
        parse_timestamp("2026-01-01") + timedelta(hours=9 * step) for step in range(60)
    ]
    start_indices = [rng.randrange(2, 50) for _ in range(16)]
    versions = [
        *(
            (
                timestamps[i],
                timestamps[i + rng.randint(-1, 6)],
                rng.choice([i, -i, None]),
            )
            for i in start_indices
        ),
        (timestamps[40], None, 100),
        (timestamps[45], parse_timestamp("9999-12-31"), 200),
        (None, None, 300),
    ]
    lookup_times = [
        *timestamps,
        parse_timestamp("1900-01-01"),
        parse_timestamp("5000-01-01"),
        parse_timestamp("9999-12-31"),
        None,
    ]

    def compute_expected(time):
        valid_versions = [
            (start, value is not None, value)
            for start, end, value in versions
            if time and start and start <= time and (end is None or time < end)
        ]
        return max(valid_versions)[2] if valid_versions else None

    schema = "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, value int"
    keyed_versions = [("EUR", *version) for version in versions] + [
        ("USD", timestamps[0], None, 400)
    ]
    segments_df = resolve_versions(
        either_session.createDataFrame(keyed_versions, schema), ["key"]
    )
    timeline = Timeline(segments_df.filter("key = 'EUR'"))
    df = either_session.createDataFrame(
        [(time,) for time in lookup_times], "time timestamp_ntz"
    )
    actual = timeline.attach(df, "time", "value").collect()
    assert len(actual) == len(lookup_times)
    assert dict(actual) == {time: compute_expected(time) for time in lookup_times}
