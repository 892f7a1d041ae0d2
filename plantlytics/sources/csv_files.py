"""CSV reader and writer with lossless round trips."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantlytics.sources.tables import Location

# Lossless dialect: quotes are escaped by doubling, backslashes are literal, leading and trailing
# whitespace is preserved, null is an empty field and an empty string is "".
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, folder: Location, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write CSV files to a new folder, capping their size because they are not splittable."""
    df.write.options(
        **CSV_DIALECT,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=rows_per_file,
    ).csv(str(folder))


def read_csv(
    spark: SparkSession, folder: Location, schema: StructType | str
) -> DataFrame:
    """Read a folder of CSV files. A header mismatch or malformed record fails the entire read."""
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    # Spark reads "" as null by default, so set nullValue to a sentinel that appears in no file.
    return reader.csv(
        str(folder),
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=uuid4().hex,
    )
