"""Daily reconciliation of clocked attendance against booked work.

Punches, work records and indirect activities are each aggregated to *day totals*: min and max
timestamps, counts and sums per person and calendar day. These totals can be re-aggregated with the
same functions, so all three sources share a single shuffle, and totals of late-arriving rows can
be merged with stored ones.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlytics.functions.columns import ColumnOrName, all_not_null
from plantlytics.functions.numbers import SUM_DECIMAL_TYPE, or_zero
from plantlytics.functions.text import get_translation
from plantlytics.functions.times import (
    HOUR,
    MINUTE,
    units_to_micros,
    elapsed_units,
    micros_to_units,
    truncate_to_day,
    truncate_to_month,
    to_epoch_micros,
)
from plantlytics.operators.intervals import with_incremental_coverage
from plantlytics.operators.joins import union_all
from plantlytics.sources.tables import Source, read_code_list, read_table, read_work

PERSON_DAY_KEYS = ["person_id", "work_date"]
HOUR_COLUMNS = ("attendance_hours", "work_hours", "indirect_hours", "difference_hours")

# Languages for cost center names in order of preference, and a name's optional code prefix.
_WORKPLACE_LANGUAGES = ("2", "1", "cs")
_CODE_PREFIX_PATTERN = r"^[0-9]+\s+"

_MERGE_AGGREGATES = {
    "arrived_at": F.min,
    "left_at": F.max,
    "punch_count": F.sum,
    "first_work_at": F.min,
    "last_entry_at": F.max,
    "record_count": F.sum,
    "booked_minutes": F.sum,
    "start": F.min,
    "end": F.max,
    "indirect_micros": F.sum,
}


@dataclass(frozen=True)
class WorkdayRules:
    """Rules for calculating the hours of a workday."""

    day_start: timedelta = timedelta(hours=6)
    """Start of the workday as an offset from midnight. Earlier time is not counted."""
    lunch: timedelta = timedelta(minutes=30)
    """Unpaid time deducted from each day's attendance."""
    default_shift: timedelta = timedelta(hours=8)
    """Shift length assumed when there is neither a departure nor a work record."""
    max_activity: timedelta = timedelta(hours=12)
    """Activities at least this long are assumed to have been left running and are excluded."""

    def counted_from(self, time: ColumnOrName, day: ColumnOrName) -> Column:
        """Return ``time``, or the start of the workday if ``time`` is earlier or null."""
        return F.greatest(time, truncate_to_day(day) + self.day_start)


STANDARD_WORKDAY = WorkdayRules()


def build_punch_entries(punches: DataFrame, *, undated: bool = False) -> DataFrame:
    """Convert punches to entries for ``day_totals``, including break and generated punches.

    If ``undated`` is set, punches without a timestamp are kept with a null ``work_date``.
    """
    return punches.filter(
        all_not_null("person_id") & (all_not_null("time") | undated)
    ).selectExpr(
        "person_id",
        "date(time) AS work_date",
        "CASE WHEN type = 'ARRIVE' THEN time END AS arrived_at",
        "CASE WHEN type = 'LEAVE' THEN time END AS left_at",
        "1L AS punch_count",
    )


def build_work_entries(
    work: DataFrame, rules: WorkdayRules, *, undated: bool = False
) -> DataFrame:
    """Convert work records to entries. Early work is shifted to the workday start, keeping its duration.

    If ``undated`` is set, records without a start are kept with a null ``work_date`` and zero minutes.
    """
    start = to_epoch_micros(rules.counted_from("started_at", "started_at"))
    minutes = or_zero(F.when(all_not_null("started_at"), F.col("worker_minutes")))
    return work.filter(
        all_not_null("person_id") & (all_not_null("started_at") | undated)
    ).select(
        "id",
        "person_id",
        F.to_date("started_at").alias("work_date"),
        F.col("started_at").alias("first_work_at"),
        F.col("created_at").alias("last_entry_at"),
        F.expr("1L AS record_count"),
        minutes.alias("booked_minutes"),
        start.alias("start"),
        (start + units_to_micros(minutes, MINUTE).cast("bigint")).alias("end"),
    )


def build_activity_entries(activities: DataFrame, rules: WorkdayRules) -> DataFrame:
    """Convert activities without a batch or operation to entries, clipped to the workday start."""
    duration_micros = elapsed_units(
        rules.counted_from("started_at", "started_at"), "finished_at"
    )
    return (
        activities.filter(
            "person_id IS NOT NULL AND batch_id IS NULL AND operation_id IS NULL"
        )
        .filter(F.col("finished_at") > truncate_to_day("started_at") + rules.day_start)
        .filter(F.expr("finished_at - started_at") < F.lit(rules.max_activity))
        .select(
            "person_id",
            F.to_date("started_at").alias("work_date"),
            duration_micros.cast("decimal(18,0)").alias("indirect_micros"),
        )
    )


def read_all_entries(
    spark: SparkSession, source: Source, rules: WorkdayRules
) -> DataFrame:
    """Read and union the punch, work and activity entries of a source, including undated ones."""
    return union_all(
        build_punch_entries(
            read_table(spark, source, "attendance_records"), undated=True
        ),
        build_work_entries(read_work(spark, source), rules, undated=True),
        build_activity_entries(read_work(spark, source, "ACTIVITY"), rules),
    )


def day_totals(entries: DataFrame, *more: Column) -> DataFrame:
    """Aggregate entries, or previously computed totals, into one row per person and day."""
    columns = [name for name in entries.columns if name in _MERGE_AGGREGATES]
    aggregates = [_MERGE_AGGREGATES[name](name).alias(name) for name in columns]
    return entries.groupBy(*PERSON_DAY_KEYS).agg(*aggregates, *more)


def read_employees(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``(person_id, employee, workplace)`` for people with both a first and a last name."""
    name = F.coalesce(get_translation("name", _WORKPLACE_LANGUAGES), "name")
    workplaces = read_code_list(spark, source, "COST_CENTER").select(
        F.col("id").alias("cost_center_id"),
        F.regexp_replace(name, _CODE_PREFIX_PATTERN, "").alias("workplace"),
    )
    return (
        read_table(spark, source, "people")
        .filter(all_not_null("lastname", "firstname"))
        .join(workplaces, "cost_center_id", "left")
        .selectExpr(
            "id AS person_id",
            "concat(lastname, ' ', firstname) AS employee",
            "workplace",
        )
    )


def reconcile_days(
    totals: DataFrame, employees: DataFrame, rules: WorkdayRules, *extra_columns: str
) -> DataFrame:
    """Build reconciliation rows from day totals, excluding days that have only activities."""
    attendance_micros = elapsed_units(
        rules.counted_from("arrived_at", "work_date") + rules.lunch,
        _effective_departure(rules),
    )
    daily_hours = totals.filter("punch_count > 0 OR record_count > 0").withColumns(
        {
            "left_at": _effective_departure(rules),
            "attended": F.greatest(attendance_micros, F.lit(0)),
            "work_hours": _work_hours(),
            # Indirect hours equal to the work hours are treated as a duplicate booking.
            "indirect_hours": or_zero(F.nullif(_indirect_hours(), _work_hours())),
        }
    )
    is_missing_attendance = F.expr(
        "arrived_at IS NULL AND (work_hours > 0 OR indirect_hours > 0)"
    )
    difference_micros = units_to_micros(
        F.expr("work_hours + indirect_hours"), HOUR
    ) - F.col("attended")
    return daily_hours.join(employees, "person_id").select(
        *PERSON_DAY_KEYS,
        "employee",
        "workplace",
        F.when(is_missing_attendance, "MISSING_ATTENDANCE")
        .otherwise("OK")
        .alias("status"),
        "arrived_at",
        "left_at",
        "first_work_at",
        "last_entry_at",
        or_zero("record_count").alias("record_count"),
        micros_to_units("attended", HOUR, 2).alias("attendance_hours"),
        "work_hours",
        "indirect_hours",
        micros_to_units(difference_micros, HOUR, 2).alias("difference_hours"),
        *extra_columns,
    )


def attendance_reconciliation(
    spark: SparkSession, source: Source, *, rules: WorkdayRules = STANDARD_WORKDAY
) -> DataFrame:
    """Compare each person's clocked hours with their booked work and indirect activity, by day.

    A negative ``difference_hours`` is unaccounted time on site. Rows are grouped by calendar
    day, so night shifts are split. A missing departure is imputed and the status remains OK;
    ``imputed_departures`` lists those days. Punches and work without a timestamp form one trailing
    row per person, with a null ``work_date`` and zero hours, so they can be found and corrected.
    """
    return _build_reconciliation(spark, source, rules).orderBy(
        F.desc("work_date"), "employee", "person_id"
    )


def daily_punch_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first arrival, last departure and punch count per person and day."""
    return day_totals(
        build_punch_entries(read_table(spark, source, "attendance_records"))
    )


def net_work_hours(
    spark: SparkSession, source: Source, *, rules: WorkdayRules = STANDARD_WORKDAY
) -> DataFrame:
    """Return the credited work hours per person and day.

    Booked time is capped at the span from the first start to the last end, so that operating
    two machines at once is not double-counted.
    """
    return day_totals(build_work_entries(read_work(spark, source), rules)).select(
        *PERSON_DAY_KEYS,
        _work_hours().alias("work_hours"),
        "first_work_at",
        "last_entry_at",
        "record_count",
    )


def indirect_hours(
    spark: SparkSession, source: Source, *, rules: WorkdayRules = STANDARD_WORKDAY
) -> DataFrame:
    """Return the activity hours not linked to a batch or operation, per person and day."""
    totals = day_totals(
        build_activity_entries(read_work(spark, source, "ACTIVITY"), rules)
    )
    return totals.select(*PERSON_DAY_KEYS, _indirect_hours().alias("indirect_hours"))


def imputed_departures(
    spark: SparkSession, source: Source, *, rules: WorkdayRules = STANDARD_WORKDAY
) -> DataFrame:
    """Return the days with an arrival but no departure, along with the imputed departure."""
    entries = union_all(
        build_punch_entries(read_table(spark, source, "attendance_records")),
        build_work_entries(read_work(spark, source), rules),
    )
    departure_source = F.when(
        F.col("last_entry_at").isNull(), "DEFAULT_SHIFT"
    ).otherwise("WORK_ENTRY")
    return (
        day_totals(entries)
        .filter("arrived_at IS NOT NULL AND left_at IS NULL")
        .select(
            *PERSON_DAY_KEYS,
            "arrived_at",
            _effective_departure(rules).alias("left_at"),
            departure_source.alias("departure_source"),
        )
    )


def work_time_overlap(
    spark: SparkSession, source: Source, *, rules: WorkdayRules = STANDARD_WORKDAY
) -> DataFrame:
    """Compare each day's booked and credited minutes with the time covered by its work intervals.

    Credited time is capped at the day's span, so a gap between records can hide an overlap.
    """
    entries = with_incremental_coverage(
        build_work_entries(read_work(spark, source), rules), PERSON_DAY_KEYS
    )
    totals = day_totals(entries, F.sum("newly_covered").alias("covered"))
    return totals.select(
        *PERSON_DAY_KEYS,
        "record_count",
        F.col("booked_minutes").cast(SUM_DECIMAL_TYPE),
        micros_to_units(_credited_micros(), MINUTE, 4, precision=38).alias(
            "credited_minutes"
        ),
        micros_to_units("covered", MINUTE, 4, precision=38).alias("covered_minutes"),
    )


def monthly_attendance_summary(
    spark: SparkSession, source: Source, *, rules: WorkdayRules = STANDARD_WORKDAY
) -> DataFrame:
    """Roll up the reconciled days by workplace and month, by workplace, and overall."""
    person_months = (
        _build_reconciliation(spark, source, rules)
        .groupBy(
            "workplace", truncate_to_month("work_date").alias("month"), "person_id"
        )
        .agg(
            F.count("*").alias("days"),
            F.expr("count_if(status = 'MISSING_ATTENDANCE') AS missing_days"),
            *(F.sum(name).alias(name) for name in HOUR_COLUMNS),
        )
    )
    level = (
        F.when(F.grouping("workplace") == 1, "ALL")
        .when(F.grouping("month") == 1, "WORKPLACE")
        .otherwise("MONTH")
    )
    summary = person_months.rollup("workplace", "month").agg(
        level.alias("level"),
        F.sum("days").alias("person_days"),
        F.count_distinct("person_id").alias("people"),
        F.sum("missing_days").alias("missing_days"),
        *(F.sum(name).cast("decimal(28,2)").alias(name) for name in HOUR_COLUMNS),
    )
    return summary.select("level", *summary.drop("level").columns)


def missing_attendance_streaks(
    spark: SparkSession,
    source: Source,
    *,
    rules: WorkdayRules = STANDARD_WORKDAY,
    min_days: int = 2,
) -> DataFrame:
    """Find consecutive workdays on which a person booked work without clocking in.

    Days without any record, such as weekends, do not break a streak.
    """
    # Window partitions stay small because each person has only one row per day.
    person_window = Window.partitionBy("person_id").orderBy("work_date")
    return (
        _build_reconciliation(spark, source, rules)
        .withColumn("streak", F.count_if(F.col("status") == "OK").over(person_window))
        .filter("status = 'MISSING_ATTENDANCE'")
        .groupBy("person_id", "streak")
        .agg(
            F.min("work_date").alias("first_date"),
            F.max("work_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.sum("work_hours").alias("work_hours"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("streak")
    )


def _build_reconciliation(
    spark: SparkSession, source: Source, rules: WorkdayRules
) -> DataFrame:
    totals = day_totals(read_all_entries(spark, source, rules))
    return reconcile_days(totals, read_employees(spark, source), rules)


def _effective_departure(rules: WorkdayRules) -> Column:
    """Return the recorded departure or, given an arrival, impute it from the last work entry or default shift."""
    arrival = F.col("arrived_at")
    imputed_departure = F.coalesce("last_entry_at", arrival + rules.default_shift)
    return F.coalesce("left_at", F.when(arrival.isNotNull(), imputed_departure))


def _credited_micros() -> Column:
    return F.least(units_to_micros("booked_minutes", MINUTE), F.expr("end - start"))


def _work_hours() -> Column:
    return or_zero(micros_to_units(_credited_micros(), HOUR, 2))


def _indirect_hours() -> Column:
    return or_zero(micros_to_units("indirect_micros", HOUR, 2))
