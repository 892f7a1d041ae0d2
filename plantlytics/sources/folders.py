"""Output folders on the cluster's file system.

Data is never overwritten or deleted. Results are written to a hidden staging folder and published
by renaming it, so readers never see partial output and an interrupted run leaves only hidden files.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plantlytics.operators.lineage import get_checkpoint_dir
from plantlytics.sources.tables import Location


class Folder:
    """A path on any file system that Spark can write to. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def given_or_new(
        cls, spark: SparkSession, path: Location | None, prefix: str
    ) -> "Folder":
        """Return the folder at ``path``, defaulting to a unique one in the checkpoint directory."""
        return cls(spark, path or f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    __fspath__ = __str__

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        entries = self._files.listStatus(self._hadoop_path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def file_count(self) -> int:
        """Count the Parquet files in the folder (non-recursive)."""
        return len(self._files.globStatus((self / "*.parquet")._hadoop_path))

    def write_json(self, name: str, content: Any) -> None:
        """Create a small JSON file in the folder."""
        stream = self._files.create((self / name)._hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=2, default=str).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read a JSON file created by ``write_json``."""
        stream = self._files.open((self / name)._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @contextmanager
    def publishing(self) -> Iterator["Folder"]:
        """Yield a hidden staging folder and rename it to this path if the block succeeds."""
        self._require_unused()
        parent = Folder(self.spark, self._hadoop_path.getParent().toString() or ".")
        staging = parent / f"_staging-{uuid4().hex}"
        yield staging
        self._require_unused()
        if not self._files.rename(staging._hadoop_path, self._hadoop_path):
            raise OSError(f"cannot rename {staging} to {self}")

    def next_version(self) -> "Folder":
        """Return the ``version=N`` subfolder for the next version to publish."""
        return self / f"version={max(self.versions(), default=0) + 1:06d}"

    def latest_version(self) -> "Folder":
        """Return the most recently published ``version=N`` subfolder."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self} holds no published version")
        return self / f"version={max(versions):06d}"

    def versions(self) -> list[int]:
        """Return the published version numbers."""
        prefix = "version="
        return [
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        ]

    def _require_unused(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} exists already")


def store_version(df: DataFrame, folder: Folder) -> DataFrame:
    """Publish ``df`` as the folder's next version and return a DataFrame that reads from it."""
    version = folder.next_version()
    with version.publishing() as staging:
        df.write.parquet(staging.path)
    return df.sparkSession.read.schema(df.schema).parquet(version.path)
