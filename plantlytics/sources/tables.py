"""Read and validate the input tables using their declared schemas."""

from collections.abc import Iterable, Iterator, Mapping
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from plantlytics.sources.schemas import SCHEMAS, to_ddl

Location = str | PathLike
Source = Location | Mapping[str, DataFrame]
"""A folder of ``<table>.parquet`` files or folders, or a mapping of table names to DataFrames."""


class InputError(ValueError):
    """Raised when an input table or column is missing, or a column has the wrong type."""


def table_path(folder: Location, table_name: str) -> str:
    """Return the path to a table in a source folder."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read an input table without schema inference, so no Spark job is triggered."""
    if isinstance(source, Mapping):
        return source[table_name].select(*SCHEMAS[table_name])
    return spark.read.schema(to_ddl(SCHEMAS[table_name])).parquet(
        table_path(source, table_name)
    )


def read_code_list(spark: SparkSession, source: Source, kind: str) -> DataFrame:
    """Read the entries of one code list, such as ``ACCOUNT`` or ``COST_CENTER``."""
    return read_table(spark, source, "code_lists").filter(F.col("kind") == kind)


def read_work(
    spark: SparkSession, source: Source, kind: str = "WORK", *other_kinds: str
) -> DataFrame:
    """Read work records of the given kinds where ``deleted`` is false."""
    records = read_table(spark, source, "work_records")
    return records.filter(F.col("kind").isin(kind, *other_kinds) & ~F.col("deleted"))


def read_person_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``(person_id, first_name, last_name)`` for every person."""
    people = read_table(spark, source, "people")
    return people.selectExpr(
        "id AS person_id", "firstname AS first_name", "lastname AS last_name"
    )


def check_tables(
    spark: SparkSession, source: Source, table_names: Iterable[str]
) -> None:
    """Raise ``InputError`` if a table is missing or does not match its declared schema.

    Spark fills a declared column with nulls if it is missing from the files, which would produce
    a plausible but incorrect report. Extra columns are allowed.
    """
    errors = []
    for name in table_names:
        try:
            if isinstance(source, Mapping):
                actual = source[name].schema
            else:
                actual = spark.read.parquet(table_path(source, name)).schema
        except (KeyError, AnalysisException):
            errors.append(f"{name} is missing")
        else:
            errors.extend(
                _find_schema_differences(
                    name, StructType.fromDDL(to_ddl(SCHEMAS[name])), actual
                )
            )
    if errors:
        raise InputError("; ".join(errors))


def _find_schema_differences(
    path: str, expected: DataType, actual: DataType
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}"
            if field.name in actual.names:
                yield from _find_schema_differences(
                    field_path, field.dataType, actual[field.name].dataType
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_differences(
            path, expected.elementType, actual.elementType
        )
    elif expected != actual:
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
