"""Read tables as streams and write streams to stored tables with exactly-once semantics."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plantlytics.operators.lineage import checkpoint
from plantlytics.sources.changes import get_added_rows
from plantlytics.sources.folders import Folder
from plantlytics.sources.schemas import SCHEMAS, to_ddl
from plantlytics.sources.tables import Location, Source, read_table

REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession,
    input_path: Location,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table's Parquet files as a stream, using its declared schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_path))


def replay(source: Source, table: str, folder: Folder, batches: int) -> DataFrame:
    """Replay a stored table as a stream of approximately ``batches`` micro-batches.

    Rows are copied to a landing directory under ``folder``. A rerun appends only the rows added
    since the last run, and raises ``InputError`` if any were updated or deleted, because a stream
    cannot retract rows. Append-only file sources need no copy: use ``read_stream`` directly.
    """
    spark = folder.spark
    landing_dir = folder / f"inbox-{table}"
    df = read_table(spark, source, table)
    file_glob = f"{landing_dir}/version=*/*.parquet"
    if is_rerun := bool(landing_dir.versions()):
        df = get_added_rows(df, spark.read.schema(df.schema).parquet(file_glob), table)
    count = df.count()
    if count or not is_rerun:
        with landing_dir.next_version().publishing() as staging:
            df.write.option("maxRecordsPerFile", math.ceil(count / batches)).parquet(
                staging.path
            )
    return read_stream(
        spark,
        file_glob,
        table,
        max(landing_dir.latest_version().file_count() // batches, 1),
    )


def start_stream(
    df: DataFrame,
    folder: Folder,
    process_batch: Callable[[str, DataFrame], None],
    *,
    aggregated: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, with a label that is stable across restarts.

    Stored tables skip labels they have already applied, which gives exactly-once semantics. If
    ``every`` sets a trigger interval, such as "1 minute", the query runs until stopped; otherwise
    it stops after processing all available data. An ``aggregated`` stream emits the updated groups.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch advances the aggregation state, so it must be materialized exactly
        # once, even if it is then skipped as already applied.
        process_batch(
            f"batch-{batch_id}", checkpoint(batch_df) if aggregated else batch_df
        )

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        df.writeStream.outputMode("update" if aggregated else "append")
        .option("checkpointLocation", (folder / "progress").path)
        .foreachBatch(on_batch)
        .trigger(**trigger)
        .start()
    )
