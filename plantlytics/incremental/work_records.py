"""Replica of the work records, maintained from a change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.columns import is_not_true
from plantlytics.operators.ranking import first_per_group
from plantlytics.sources.folders import Folder
from plantlytics.sources.schemas import SCHEMAS
from plantlytics.sources.stored import KeyedTable
from plantlytics.sources.tables import Location


class WorkRecordStore:
    """Store that keeps the highest version of each record id, regardless of arrival order.

    Deleted records are retained as tombstones so that an older version cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self._records = KeyedTable(Folder(spark, folder), ["id"], sorted_by="id")

    def applied(self) -> list[str]:
        """Return the labels of the deliveries merged so far."""
        return self._records.labels()

    def merge(self, label: str, changes_df: DataFrame) -> None:
        """Upsert full work records, writing only those with a new id or a higher ``version``."""
        if self._records.has(label):
            return
        changes_df = changes_df.select(*SCHEMAS["work_records"], "version")
        latest_df = first_per_group(changes_df, ["id"], [F.desc("version")])
        if self._records.exists():
            stored_df = self._records.read(changes_df.select("id"))
            stored_df = stored_df.selectExpr(
                "id AS stored_id", "version AS stored_version"
            )
            is_stale = F.expr("id = stored_id AND version <= stored_version")
            latest_df = latest_df.join(stored_df, is_stale, "left_anti")
        self._records.upsert(label, latest_df)

    def read(self) -> DataFrame:
        """Return non-deleted records with all columns, including ``version``."""
        return self._records.read().filter(is_not_true("deleted"))
