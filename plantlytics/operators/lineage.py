"""Materialize intermediate results to shared storage that survives executor loss."""

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import Any, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

_setup_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder within ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. On a cluster, a machine's own temporary
    folder would be invisible to the other executors and lost with that machine.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="plantlytics-")
            )
        return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return a checkpoint with its row count (``rows``) and other metrics, using one Spark job."""
    observation = Observation()
    aliased_exprs = [
        expr.alias(name)
        for name, expr in {"rows": F.count("*"), **metric_exprs}.items()
    ]
    return checkpoint(rows.observe(observation, *aliased_exprs)), observation.get


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the checkpoint directory and read it back.

    A checkpoint inherits the planner's size estimate, which multiplies with every join. A Parquet
    table reports its actual size, so iterative jobs call this periodically to reset the estimate.
    """
    path = f"{get_checkpoint_dir(rows.sparkSession)}/table-{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], T], max_workers: int = 4
) -> list[T]:
    """Run independent steps that trigger Spark jobs concurrently; return results in input order.

    The final passes of a graph traversal use few executors, so other steps can use the idle ones.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each step separately so it gets its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
