"""CSV ledger exports and their ingestion into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.functions.numbers import or_zero, sum_or_zero
from plantlytics.functions.times import truncate_to_month
from plantlytics.sources.csv_files import ROWS_PER_FILE, read_csv, write_csv
from plantlytics.sources.folders import Folder
from plantlytics.sources.schemas import SCHEMAS, to_ddl
from plantlytics.sources.stored import validate_label
from plantlytics.sources.tables import Location, Source, read_code_list, read_table

ACCEPTED = "ACCEPTED"

_COLUMNS = SCHEMAS["accounting_moves"]
_ADDED_COLUMNS = {
    "outcome": "string",
    "export": "string",
    "area": "string",
    "month": "date",
}


def write_ledger_export(
    postings: DataFrame, folder: Location, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write postings as CSV files."""
    write_csv(postings.select(*_COLUMNS), folder, rows_per_file)


def read_ledger_export(spark: SparkSession, folder: Location) -> DataFrame:
    """Read postings from CSV. A header mismatch or malformed record fails the entire read."""
    return read_csv(spark, folder, to_ddl(_COLUMNS))


def with_outcome(spark: SparkSession, source: Source, postings: DataFrame) -> DataFrame:
    """Validate postings and add ``outcome``: ACCEPTED, or the first applicable rejection reason."""
    reference_tables = {
        "account_id": read_code_list(spark, source, "ACCOUNT"),
        "cost_center_id": read_code_list(spark, source, "COST_CENTER"),
        "accounting_document_id": read_table(spark, source, "accounting_documents"),
    }
    joined_df = postings
    for foreign_key, reference_df in reference_tables.items():
        known_ids = reference_df.select(
            F.col("id").alias(foreign_key), F.lit(True).alias(f"known_{foreign_key}")
        )
        joined_df = joined_df.join(known_ids, foreign_key, "left")
    is_orphaned = {
        name: F.expr(f"{name} IS NOT NULL AND known_{name} IS NULL")
        for name in reference_tables
    }
    outcome = (
        F.when(F.col("time").isNull(), "NO_TIME")
        .when(
            F.col("account_id").isNull() | is_orphaned["account_id"], "UNKNOWN_ACCOUNT"
        )
        .when(F.coalesce("debit_amount", "credit_amount").isNull(), "NO_AMOUNT")
        .when(is_orphaned["accounting_document_id"], "UNKNOWN_DOCUMENT")
        .when(is_orphaned["cost_center_id"], "UNKNOWN_CENTER")
        .otherwise(ACCEPTED)
    )
    return joined_df.select(*postings.columns, outcome.alias("outcome"))


class LedgerStore:
    """Storage for loaded exports: a ledger table partitioned by month, plus a quarantine table.

    A single write populates both, keeping them consistent. Postings have no deduplication key, so
    each export is loaded in full and a new version supersedes the previous one.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def load(self, export_name: str, csv_folder: Location, source: Source) -> None:
        """Load CSV files as the named export; ``source`` provides the documents and code lists."""
        area = F.when(F.col("outcome") == ACCEPTED, "ledger").otherwise("quarantine")
        postings = with_outcome(
            self._spark, source, read_ledger_export(self._spark, csv_folder)
        )
        postings = postings.withColumns(
            {"area": area, "month": truncate_to_month("time")}
        )
        export_folder = self._folder / f"export={validate_label(export_name)}"
        with export_folder.next_version().publishing() as staging:
            writer = postings.hint("rebalance", "area", "month").write.partitionBy(
                "area", "month"
            )
            writer.parquet(staging.path)

    def ledger(self) -> DataFrame:
        """Return the accepted postings from all exports."""
        return self._read("ledger")

    def quarantine(self) -> DataFrame:
        """Return the quarantined postings, with the rejection reason in ``outcome``."""
        return self._read("quarantine")

    def summary(self) -> DataFrame:
        """Return control totals by outcome and month, for reconciliation with the source system."""
        return (
            self.ledger()
            .unionByName(self.quarantine())
            .groupBy("outcome", "month")
            .agg(
                F.count("*").alias("row_count"),
                sum_or_zero("debit_amount").alias("debit"),
                sum_or_zero("credit_amount").alias("credit"),
                or_zero(F.sum(F.length("text"))).alias("text_length"),
            )
        )

    def _read(self, area: str) -> DataFrame:
        latest_paths = [
            (self._folder / name).latest_version().path for name in self._folder.names()
        ]
        reader = self._spark.read.schema(to_ddl({**_COLUMNS, **_ADDED_COLUMNS}))
        postings = reader.option("basePath", self._folder.path).parquet(*latest_paths)
        return postings.filter(F.col("area") == area).drop("area", "version")
