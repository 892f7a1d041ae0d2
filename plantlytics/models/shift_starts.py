"""Estimate actual shift start times by clustering clock-ins."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.columns import is_not_true, all_not_null
from plantlytics.operators.lineage import checkpoint
from plantlytics.sources.tables import Source, read_table


def shift_start_clusters(
    spark: SparkSession, source: Source, *, clusters: int = 4
) -> DataFrame:
    """Cluster terminal clock-ins by minute of the day.

    This shows whether a single start time is adequate for the attendance report. Spark aggregates
    the clock-ins into a histogram over the day's 1,440 minutes. That is small enough to solve
    k-means exactly, without further passes over the data or random initialization.
    """
    histogram = checkpoint(
        read_table(spark, source, "attendance_records")
        .filter("type = 'ARRIVE'")
        .filter(is_not_true("is_break") & all_not_null("time", "ip_address"))
        .groupBy((F.hour("time") * 60 + F.minute("time")).alias("minute"))
        .count()
    )
    minutes, counts = (
        np.array(sorted(histogram.collect()), dtype=float).reshape(-1, 2).T
    )
    starts = F.lit(find_optimal_cluster_starts(minutes, counts, clusters)).cast(
        "array<double>"
    )
    cluster = F.size(F.filter(starts, lambda start: start <= F.col("minute")))
    return histogram.groupBy(cluster.alias("cluster")).agg(
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.sum("count").alias("punch_count"),
        F.expr("sum(minute * count) / sum(count) AS center_minute"),
    )


def find_optimal_cluster_starts(
    values: np.ndarray, weights: np.ndarray, clusters: int
) -> list[float]:
    """Solve weighted 1-D k-means exactly on sorted values and return each cluster's first value."""

    def compute_range_sums(terms: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0.0], np.cumsum(terms)])
        return prefix_sums[None, :] - prefix_sums[:, None]

    # error[i, j] is the squared error of values[i:j] as a single cluster.
    weight, first_moment, second_moment = (
        compute_range_sums(weights * values**power) for power in range(3)
    )
    error = np.where(
        weight > 0,
        second_moment - first_moment**2 / np.where(weight > 0, weight, 1),
        np.inf,
    )

    min_error = np.concatenate([[0.0], np.full(len(values), np.inf)])
    backpointers = []
    for _ in range(min(clusters, len(values))):
        candidate_errors = min_error[:, None] + error
        backpointers.append(candidate_errors.argmin(axis=0))
        min_error = candidate_errors.min(axis=0)

    starts, end = [], len(values)
    for start_by_end in reversed(backpointers):
        end = start_by_end[end]
        starts.insert(0, float(values[end]))
    return starts
