"""Incremental attendance reconciliation that handles late-arriving punches and work records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import YEAR
from plantlytics.functions.columns import all_not_null
from plantlytics.incremental.deliveries import iter_delivery_batches
from plantlytics.operators.joins import union_all
from plantlytics.plans.workforce.attendance import (
    PERSON_DAY_KEYS,
    STANDARD_WORKDAY,
    WorkdayRules,
    read_all_entries,
    day_totals,
    read_employees,
    reconcile_days,
)
from plantlytics.sources.folders import Folder
from plantlytics.sources.stored import KeyedTable, StoredTable
from plantlytics.sources.tables import Location, Source, read_table, read_work

CUTOFFS = (date(YEAR, 7, 1), date(YEAR, 12, 1))


class AttendanceStore:
    """Store for reconciled days and the per-delivery daily totals used to recompute them.

    Each delivery reads only the affected months and writes only the affected days.
    Punches and work records from earlier deliveries are never reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        rules: WorkdayRules = STANDARD_WORKDAY,
    ):
        root = Folder(spark, folder)
        self._spark = spark
        self._rules = rules
        self._totals = StoredTable(root / "totals", by_month_of="work_date")
        self.days = KeyedTable(root / "days", PERSON_DAY_KEYS)

    def applied(self) -> list[int]:
        """Return the ids of fully applied deliveries."""
        return [int(label) for label in self.days.labels()]

    def apply(self, delivery_id: int, source: Source) -> None:
        """Apply new punches and work records. ``source`` must include all people and code lists."""
        label = str(delivery_id)
        if self.days.has(label):
            return
        # An activity marks its day as affected even if it contributes no time.
        activity_days_df = (
            read_work(self._spark, source, "ACTIVITY")
            .filter(all_not_null("person_id"))
            .selectExpr("person_id", "date(started_at) AS work_date")
        )
        new_totals_df = day_totals(
            union_all(
                read_all_entries(self._spark, source, self._rules), activity_days_df
            )
        )
        self._totals.append(
            label, new_totals_df.withColumn("delivery", F.lit(delivery_id))
        )

        affected_totals_df = self._totals.read(
            self._totals.changed_by(label).select(*PERSON_DAY_KEYS)
        )
        merged_df = day_totals(
            affected_totals_df, F.max("delivery").alias("last_delivery")
        )
        employees_df = read_employees(self._spark, source)
        self.days.upsert(
            label, reconcile_days(merged_df, employees_df, self._rules, "last_delivery")
        )


def attendance_reconciliation_upsert(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    cutoffs: Sequence[date] = CUTOFFS,
    rules: WorkdayRules = STANDARD_WORKDAY,
) -> DataFrame:
    """Backfill an ``AttendanceStore``, splitting history into deliveries by ``created_at``.

    Returns the stored days, each with the last delivery that affected it. A rerun with the same
    ``folder`` resumes where it stopped and applies new rows as an additional delivery.
    """
    root = Folder.given_or_new(spark, folder, "attendance")
    store = AttendanceStore(spark, root, rules)
    dimension_tables, fact_tables = (
        {name: read_table(spark, source, name) for name in names}
        for names in (("people", "code_lists"), ("attendance_records", "work_records"))
    )
    for delivery_id, batch in iter_delivery_batches(
        fact_tables, "created_at", cutoffs, root
    ):
        store.apply(delivery_id, dimension_tables | batch)
    return store.days.read()
