"""Versioned Parquet tables that persist job state across deliveries or micro-batches.

Each write atomically publishes a ``commit=<number>`` subfolder with a small metadata file holding
the delivery or batch label and the table's active commits. Writes are idempotent per label. Commit
folders are never listed, so the cost of a commit does not depend on the length of the history.
Each table supports a single writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantlytics.functions.columns import ColumnOrName, any_of
from plantlytics.functions.times import truncate_to_month
from plantlytics.operators.joins import join_lookup, build_id_range_filter, union_all
from plantlytics.operators.ranking import first_per_group
from plantlytics.operators.sizing import MAX_GROUP_ROWS, is_estimated_small
from plantlytics.sources.folders import Folder

_LABEL = re.compile(r"[A-Za-z0-9_.-]+")
_RECORD_FILE = "_commit.json"
_NO_COMMIT = {"number": 0, "label": None, "applied": 0, "live": []}


def validate_label(label: str) -> str:
    """Return the label, or raise ``ValueError`` if it is not safe to use in a folder name."""
    if not _LABEL.fullmatch(label):
        raise ValueError(f"{label!r} may hold only letters, digits, '_', '.' and '-'")
    return label


class StoredTable:
    """An append-only table.

    ``by_month_of`` partitions commits by the month of that column, enabling partition pruning for
    scoped reads. ``sorted_by`` sorts files by that id column, so reads scoped by it skip most of
    each file, regardless of which ids arrived together.

    Every ``compact_after`` commits are compacted into one that replaces them for readers, and
    compacted commits are in turn compacted at the same threshold. This tiered compaction keeps
    both the number of folders per read and write amplification low as the table grows.
    """

    def __init__(
        self,
        folder: Folder,
        *,
        by_month_of: str | None = None,
        sorted_by: str | None = None,
        compact_after: int = 50,
    ):
        if compact_after < 2:
            raise ValueError("compact_after must be at least 2")
        self._folder = folder
        self._by_month_of = by_month_of
        self._sorted_by = sorted_by
        self._compact_after = compact_after
        self._last_seen = _NO_COMMIT

    def exists(self) -> bool:
        """Return whether the table has any commits. It has no schema until the first one."""
        return self._latest()["number"] > 0

    def has(self, label: str) -> bool:
        """Return whether ``label`` has been committed."""
        return self._record_of(label) is not None

    def labels(self) -> list[str]:
        """Return committed labels, oldest first. Unlike ``has``, this reads all commit metadata."""
        commits = map(self._record, range(1, self._latest()["number"] + 1))
        return [commit["label"] for commit in commits if commit["label"]]

    def append(self, label: str, df: DataFrame) -> None:
        """Append ``df`` unless ``label`` has already been committed."""
        if self.has(label):
            return
        commit = self._commit(label, df)
        compaction_interval = self._compact_after
        while commit["applied"] % compaction_interval == 0:
            to_compact = commit["live"][-self._compact_after :]
            commit = self._commit(
                None, self._merged(self._open(to_compact)), replaces=to_compact
            )
            compaction_interval *= self._compact_after

    def read(
        self, scope: DataFrame | None = None, *, after: str | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the commit labeled ``after``.

        If ``scope`` is given, semi-join to it on all its columns, skipping files that cannot
        match based on their month partition or id range.
        """
        commit = self._latest() if after is None else self._applied(after)
        return self._read(commit["live"], scope)

    def read_before(self, label: str, scope: DataFrame | None = None) -> DataFrame:
        """Read the snapshot from just before ``label`` was committed."""
        prior_versions = self._applied(label)["live"][:-1]
        return (
            self._read(prior_versions, scope)
            if prior_versions
            else self.changed_by(label).limit(0)
        )

    def read_months(
        self, periods: DataFrame, start: ColumnOrName, end: ColumnOrName
    ) -> DataFrame:
        """Read the month partitions that overlap any of ``periods``, plus the null partition."""
        # Static partition pruning needs literals. The collect is bounded to one row per month.
        month_ranges = (
            periods.select(truncate_to_month(start), truncate_to_month(end))
            .toDF("first", "last")
            .dropna()
        )
        merged_ranges = []
        for first, last in sorted(
            month_ranges.groupBy("first").agg(F.max("last")).collect()
        ):
            if merged_ranges and (first - merged_ranges[-1][1]).days <= 31:
                merged_ranges[-1][1] = max(merged_ranges[-1][1], last)
            else:
                merged_ranges.append([first, max(first, last)])
        month = F.col("in_month")
        partition_filter = any_of(
            [month.isNull(), *(month.between(*bounds) for bounds in merged_ranges)]
        )
        return self._current(
            self._open(self._latest()["live"]).filter(partition_filter)
        )

    def changed_by(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label."""
        return self._open([self._applied(label)["number"]]).drop(
            "commit", "in_month", "_removed"
        )

    def _read(self, versions: list[int], scope: DataFrame | None) -> DataFrame:
        df = self._open(versions)
        return self._current(df if scope is None else self._within(df, scope))

    def _current(self, committed_df: DataFrame) -> DataFrame:
        return self._merged(committed_df)

    def _merged(self, committed_df: DataFrame) -> DataFrame:
        return committed_df.drop("commit", "in_month")

    def _within(self, df: DataFrame, scope: DataFrame) -> DataFrame:
        if self._by_month_of in scope.columns:
            months = scope.agg(
                F.collect_set(truncate_to_month(self._by_month_of))
            ).first()[0]
            df = df.filter(F.col("in_month").isin(months) | F.col("in_month").isNull())
        elif scope.dtypes[0][1] == "bigint" and not is_estimated_small(
            df, MAX_GROUP_ROWS
        ):
            df = df.filter(build_id_range_filter(scope, scope.columns[0]))
        return join_lookup(df, scope.distinct(), scope.columns, "left_semi")

    def _latest(self) -> dict[str, Any]:
        """Find the latest commit's metadata by exponential search from the last commit seen."""
        version, step = self._last_seen["number"], 1
        while step:
            if (self._folder / _commit_folder_name(version + step)).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._last_seen["number"]:
            self._last_seen = self._record(version)
        return self._last_seen

    def _record(self, version: int) -> dict[str, Any]:
        return (self._folder / _commit_folder_name(version)).read_json(_RECORD_FILE)

    def _attempts(self, label: str) -> Folder:
        """Return the label's index folder, with one marker file per attempted commit number."""
        return self._folder / f"_labels/label={validate_label(label)}"

    def _record_of(self, label: str) -> dict[str, Any] | None:
        attempts = map(int, self._attempts(label).names())
        commits = (
            self._record(version)
            for version in attempts
            if version <= self._latest()["number"]
        )
        return next((commit for commit in commits if commit["label"] == label), None)

    def _applied(self, label: str) -> dict[str, Any]:
        if (commit := self._record_of(label)) is None:
            raise KeyError(f"{label!r} has not been applied to {self._folder}")
        return commit

    def _commit(
        self, label: str | None, df: DataFrame, replaces: Sequence[int] = ()
    ) -> dict:
        partition_columns = ["in_month"] if self._by_month_of else []
        if partition_columns:
            df = df.withColumn("in_month", truncate_to_month(self._by_month_of))
            df = df.hint("rebalance", *partition_columns)
        if self._sorted_by:
            df = df.sortWithinPartitions(*partition_columns, self._sorted_by)
        previous_commit = self._latest()
        version = previous_commit["number"] + 1
        commit = {
            "number": version,
            "label": label,
            "applied": previous_commit["applied"] + (label is not None),
            "live": [
                *(v for v in previous_commit["live"] if v not in replaces),
                version,
            ],
            "schema": df.schema.jsonValue(),
        }
        if label and str(version) not in self._attempts(label).names():
            self._attempts(label).write_json(str(version), None)
        with (self._folder / _commit_folder_name(version)).publishing() as staging:
            df.write.partitionBy(partition_columns).parquet(staging.path)
            staging.write_json(_RECORD_FILE, commit)
        self._last_seen = commit
        return commit

    def _open(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"nothing has been committed to {self._folder}")
        schema = StructType.fromJson(self._record(versions[-1])["schema"])
        reader = self._folder.spark.read.schema(schema.add("commit", "string"))
        paths = [
            f"{self._folder}/{_commit_folder_name(version)}" for version in versions
        ]
        return reader.option("basePath", self._folder.path).parquet(*paths)


class KeyedTable(StoredTable):
    """A merge-on-read table. Commits store only changed rows; reads return the latest per key."""

    def __init__(self, folder: Folder, keys: Sequence[str], **options):
        super().__init__(folder, **options)
        self._keys = list(keys)

    def upsert(self, label: str, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have at most one row per key."""
        self.append(label, df.withColumn("_removed", F.lit(False)))

    def merge(
        self, label: str, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union ``df`` with the stored rows for its keys, apply ``combine`` and upsert the result."""
        if self.exists():
            df = union_all(df, self.read(df.select(*self._keys)))
        self.upsert(label, combine(df))

    def restate(
        self, label: str, df: DataFrame, scope: DataFrame | None = None
    ) -> None:
        """Overwrite the rows in ``scope`` with ``df``, writing only inserts, updates and deletes."""
        if not self.exists():
            self.upsert(label, df)
            return
        row_struct = F.struct(*df.columns)
        new_and_old = union_all(
            df.select(*self._keys, row_struct.alias("_new")),
            self.read(scope).select(*self._keys, row_struct.alias("_old")),
        )
        changes = (
            new_and_old.groupBy(*self._keys)
            .agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
            .filter("NOT _new <=> _old")
            .selectExpr("coalesce(_new, _old) AS _row", "_new IS NULL AS _removed")
        )
        self.append(label, changes.select("_row.*", "_removed"))

    def _current(self, committed_df: DataFrame) -> DataFrame:
        return self._merged(committed_df).filter("NOT _removed").drop("_removed")

    def _merged(self, committed_df: DataFrame) -> DataFrame:
        return super()._merged(
            first_per_group(committed_df, self._keys, [F.desc("commit")])
        )


def _commit_folder_name(version: int) -> str:
    return f"commit={version:09d}"
