"""Change detection for input tables between job runs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.operators.joins import union_all
from plantlytics.operators.lineage import checkpoint_with_metrics
from plantlytics.sources.erp import ErpFolder
from plantlytics.sources.tables import InputError, Source, read_table, table_path


def fingerprint(spark: SparkSession, source: Source, name: str) -> str:
    """Return a short fingerprint that changes whenever the table changes.

    For a folder of tables or ERP relations, only file paths, sizes and modification times are used.
    A DataFrame source requires a full scan.
    """
    if isinstance(source, ErpFolder):
        # A source ignores files added after it was opened, so include how many it actually reads.
        input_file_count = F.lit(len(source[name].inputFiles()))
        files = union_all(*(_files(spark, path) for path in source.paths(name)))
        df = files.withColumn("opened", input_file_count)
    elif isinstance(source, Mapping):
        df = read_table(spark, source, name)
    else:
        df = _files(spark, table_path(source, name))
    count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash().cast("decimal(20,0)"))
    ).first()
    return f"{count}:{hash_sum or 0}"


def row_hash() -> Column:
    """Return a 64-bit hash of the whole row that is sensitive to which columns are null."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return F.xxhash64(F.to_json(F.struct("*"), json_options))


def get_added_rows(
    current_df: DataFrame, previous_df: DataFrame, name: str
) -> DataFrame:
    """Return the rows added since ``previous_df``, preserving duplicates like ``EXCEPT ALL``.

    Raises ``InputError`` if any row occurs more often in ``previous_df`` than in ``current_df``.
    """
    signed_df = current_df.withColumn("_gain", F.lit(1)).union(
        previous_df.withColumn("_gain", F.lit(-1))
    )
    count_deltas, metrics = checkpoint_with_metrics(
        signed_df.groupBy(*current_df.columns)
        .agg(F.sum("_gain").alias("_gain"))
        .filter("_gain <> 0"),
        lost=F.expr("sum(greatest(-_gain, 0))"),
    )
    if metrics["lost"]:
        raise InputError(
            f"{metrics['lost']} row(s) of {name} were changed or removed since the last run; "
            "start again in a new folder"
        )
    return count_deltas.withColumn("_gain", F.expr("explode(sequence(1, _gain))")).drop(
        "_gain"
    )


def _files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr("path", "length", "unix_millis(modificationTime)")
