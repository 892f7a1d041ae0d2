"""Helpers for adding columns to a caller's DataFrame without column name collisions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.operators.joins import join_lookup
from plantlytics.operators.lineage import checkpoint_with_metrics
from plantlytics.operators.sizing import ConfigurableLimit

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: a run of characters other than ASCII whitespace."""

MAX_BUCKET_TASKS = ConfigurableLimit("spark.plantlytics.bucketTasks", 32_768)
"""Maximum tasks in a bucket shuffle. Above this, each task processes several buckets sequentially."""

_NUMBERS_PER_TASK = 500_000


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def make_temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that no column name in ``df`` contains, so suffixes are safe."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(
        prefix + base_name in name
        for base_name in base_names
        for name in existing_names
    ):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def join_as_struct(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` on its ``key`` column, adding the matching row as the struct ``output_col``."""
    join_key = f"{output_col}_key"
    struct_df = lookup_df.select(
        F.col("key").alias(join_key), F.struct("*").alias(output_col)
    )
    return join_lookup(df.withColumn(join_key, key), struct_df, [join_key], how).drop(
        join_key
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_and_coalesce(
    df: DataFrame, least_tasks: int | None = None, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df``, coalesce it according to its size, and return it with its metrics.

    A small result derived from a large table would otherwise keep all its partitions, and each
    later shuffle would write files for every one. Size is the ``numbers`` metric, falling back to
    the row count. The target is at least ``least_tasks`` partitions, one per core by default.
    """
    df, metrics = checkpoint_with_metrics(df, **metric_exprs)
    num_partitions = (
        metrics.get("numbers") or metrics["rows"]
    ) // _NUMBERS_PER_TASK + 1
    least_tasks = least_tasks or df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(num_partitions, least_tasks)), metrics


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, which operators use to choose a bucket count."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def map_buckets(
    df: DataFrame,
    num_buckets: int,
    func: Callable[[Iterable[dict]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each ``bucket``, one bucket at a time.

    Buckets are sized to fit in memory, so a large corpus has more buckets than a stage can have
    tasks. Spark's sort, which can spill to disk, groups the rows by bucket within each partition.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, bucket_rows in groupby(rows, itemgetter("bucket")):
            yield from func(bucket_rows)

    partitioned_df = df.repartitionById(
        min(num_buckets, MAX_BUCKET_TASKS.of(df)), "bucket"
    )
    return partitioned_df.sortWithinPartitions("bucket").mapInArrow(
        process_partition, schema
    )


def hash_range_id(df: DataFrame, hash_col: Column) -> Column:
    """Map a 64-bit hash to an ordered range id by its top bits, with a few equal ranges per task."""
    return F.shiftright(hash_col, 62 - get_shuffle_partitions(df).bit_length())


def with_offset(
    df: DataFrame,
    key: Column,
    order_by: Sequence[Column],
    size: Column,
    ranges_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col``: the matching row of ``ranges_df`` plus a global ``offset``.

    ``key`` identifies the row's range, and ``ranges_df`` maps each ``key`` to its ``start``. The
    offset is that start plus the sizes of the preceding rows in the range, so a running total over
    any number of rows takes one shuffle and only needs to sort within each range.
    """
    range_col = f"{output_col}_slice"
    # Compute the sort keys before the shuffle, so their source columns need not be shuffled.
    sort_keys = {f"{output_col}_order{i}": column for i, column in enumerate(order_by)}
    window = Window.partitionBy(range_col).orderBy(*sort_keys)
    preceding_size = F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1))
    struct_df = ranges_df.select(
        F.col("key").alias(range_col), F.struct("*").alias(output_col)
    )
    offset = F.col(output_col)["start"] + F.coalesce(preceding_size, F.lit(0))
    return (
        df.withColumns({range_col: key, **sort_keys})
        .join(struct_df, range_col)
        .withColumn(output_col, F.col(output_col).withField("offset", offset))
        .drop(range_col, *sort_keys)
    )
