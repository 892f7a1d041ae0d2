"""Ingest time clock JSON Lines files, which may contain duplicate and malformed records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.attributes import STRICT_JSON
from plantlytics.functions.columns import is_not_true
from plantlytics.functions.times import truncate_to_month
from plantlytics.operators.joins import join_lookup, union_all
from plantlytics.operators.lineage import checkpoint
from plantlytics.sources.folders import Folder
from plantlytics.sources.schemas import SCHEMAS, to_ddl
from plantlytics.sources.stored import StoredTable
from plantlytics.sources.tables import Location
from plantlytics.streaming.runner import start_stream

ACCEPTED = "ACCEPTED"

_COLUMNS = SCHEMAS["attendance_records"]


def serialize_punches(punches: DataFrame) -> DataFrame:
    """Serialize each punch to a JSON ``line``, keeping null fields and microsecond precision."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return punches.select(F.to_json(F.struct(*_COLUMNS), options).alias("line"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its ``count`` and parsed ``punch`` and ``id``, or ``fault``.

    The fault is MALFORMED for invalid JSON, BAD_FIELD if a value does not match its column's type,
    and NO_ID for any other JSON without an id. Lines are deduplicated and counted before parsing,
    so a terminal that repeatedly resends one line adds little overhead.
    """
    # from_json stops at the first closing brace; wrap the line in an array to detect trailing data.
    is_single_json_value = (
        F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1
    )

    def parse_json(schema_ddl: str) -> Column:
        options = STRICT_JSON | {"columnNameOfCorruptRecord": "_unread"}
        return F.from_json("line", f"{schema_ddl}, _unread string", options)

    is_object = F.col("line").rlike(r"^\s*\{")
    parse_error = (
        F.when(is_not_true(is_single_json_value), "MALFORMED")
        .when(
            F.col("punch._unread").isNull(), F.when(F.col("punch.id").isNull(), "NO_ID")
        )
        .when(~is_object, "NO_ID")
        .when(parse_json("id string")["_unread"].isNull(), "BAD_FIELD")
        .otherwise("MALFORMED")
    )
    line_counts = lines.toDF("line").groupBy("line").count()
    parsed = checkpoint(
        line_counts.withColumn("punch", parse_json(to_ddl(_COLUMNS)))
        .withColumn("fault", parse_error)
        .withColumn(
            "punch",
            F.when(F.col("fault").isNull(), F.col("punch").dropFields("_unread")),
        )
    )
    return parsed.select("*", "punch.id", "punch.person_id")


def classify_lines(
    parsed: DataFrame, people: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Classify parsed lines as ``(line, punch, outcome, copies)``.

    ``copies`` sums to the input line count. Valid lines are deduplicated by id, with all but one
    marked RESENT. If the id is already in ``existing``, accepted or not, all are marked RESENT.
    """
    first_lines = parsed.groupBy("id").agg(F.min("line").alias("first_line"))
    if existing is not None:
        first_lines = first_lines.join(existing.select("id"), "id", "left_anti")
    known_people = people.selectExpr("id AS person_id", "true AS is_known")
    parse_error = F.when(F.col("fault").isNotNull(), F.col("fault"))
    first_copy_outcome = (
        parse_error.when(~F.col("line").eqNullSafe(F.col("first_line")), "RESENT")
        .when(F.col("punch.time").isNull(), "NO_TIME")
        .when(is_not_true(F.col("punch.type").isin("ARRIVE", "LEAVE")), "BAD_TYPE")
        .when(F.col("is_known").isNull(), "UNKNOWN_PERSON")
        .otherwise(ACCEPTED)
    )
    outcomes = F.array(
        F.struct(first_copy_outcome.alias("outcome"), F.expr("1L AS copies")),
        F.struct(
            parse_error.otherwise("RESENT").alias("outcome"),
            F.expr("count - 1 AS copies"),
        ),
    )
    return (
        join_lookup(parsed, first_lines, ["id"])
        .join(known_people, "person_id", "left")
        .select("line", "punch", F.inline(outcomes))
        .filter("copies > 0")
    )


class PunchStore:
    """Stores ``accepted`` punches, partitioned by month, and rejected lines in ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: Location):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self.accepted = StoredTable(self._folder / "accepted", by_month_of="time")
        self.quarantine = StoredTable(self._folder / "quarantine")

    def load(self, input_dir: Location, people: DataFrame) -> None:
        """Ingest the files added to ``input_dir`` since the last run."""
        new_lines = self._spark.readStream.text(str(input_dir))
        start_stream(
            new_lines,
            self._folder,
            lambda label, lines: self._store(label, lines, people),
        ).awaitTermination()

    def summary(self) -> DataFrame:
        """Count the lines ingested so far, by outcome and month."""
        accepted = self.accepted.read().selectExpr(
            "time", f"'{ACCEPTED}' outcome", "1L copies"
        )
        return (
            union_all(accepted, self.quarantine.read())
            .groupBy("outcome", truncate_to_month("time").alias("month"))
            .agg(F.sum("copies").alias("line_count"))
        )

    def _store(self, label: str, lines: DataFrame, people: DataFrame) -> None:
        parsed = parse_lines(lines)
        ids = parsed.select("id").dropna()
        existing_dfs = []
        if self.accepted.exists():
            existing_dfs.append(self.accepted.read(ids))
        # The quarantine is written first, so a retried batch must exclude its own earlier write.
        if self.quarantine.has(label):
            existing_dfs.append(self.quarantine.read_before(label, ids))
        elif self.quarantine.exists():
            existing_dfs.append(self.quarantine.read(ids))
        classified = classify_lines(
            parsed, people, union_all(*existing_dfs) if existing_dfs else None
        )
        is_accepted = F.col("outcome") == ACCEPTED
        rejected = classified.filter(~is_accepted)
        self.quarantine.append(
            label,
            rejected.select("line", "outcome", "copies", "punch.id", "punch.time"),
        )
        self.accepted.append(label, classified.filter(is_accepted).select("punch.*"))
