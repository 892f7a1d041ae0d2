"""CSV export of the standard reports, with configurable header and value translations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.defaults import AS_OF
from plantlytics.operators.joins import union_all
from plantlytics.operators.lineage import run_concurrently
from plantlytics.plans.suite import (
    REPORTS,
    for_each_report,
    resolve_report_parameters,
    get_input_tables,
)
from plantlytics.sources.csv_files import read_csv, write_csv
from plantlytics.sources.folders import Folder
from plantlytics.sources.shared import SharedSource
from plantlytics.sources.tables import Location, Source, check_tables

_SUMMARY_SCHEMA = "report string, heading string, value string, row_count bigint"


class TranslationError(ValueError):
    """Raised when a translation does not match its report or is not reversible."""


@dataclass(frozen=True)
class ColumnTranslation:
    """A column's output header (``heading``) and exact-match value replacements (``texts``)."""

    heading: str
    texts: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if len(set(self.texts.values())) < len(self.texts):
            raise TranslationError(
                f"two values under {self.heading!r} would get the same text"
            )

    def applied_to(self, column: Column) -> Column:
        """Translate the column's values and alias it to the output header."""
        if self.texts:
            value_map = F.map_from_arrays(
                F.lit([*self.texts]), F.lit([*self.texts.values()])
            )
            column = F.coalesce(value_map[column], column)
        return column.alias(self.heading)


ReportTranslations = Mapping[str, Mapping[str, ColumnTranslation]]
"""Translations keyed by report name, then column name."""

# Headers and status labels in the plant's local language.
CZECH_TRANSLATIONS: ReportTranslations = {
    "attendance_reconciliation": {
        "status": ColumnTranslation(
            "stav_dochazky", {"OK": "V pořádku", "MISSING_ATTENDANCE": "CHYBÍ DOCHÁZKA"}
        )
    },
    "budget_drawdown": {
        "status": ColumnTranslation(
            "stav_rozpoctu",
            {
                "NOT_SET": "Nenastaveno",
                "EXCEEDED": "Překročeno",
                "EXHAUSTED": "Vyčerpáno",
                "WITHIN_BUDGET": "V rámci rozpočtu",
            },
        )
    },
    "overtime_net_hours": {
        "status": ColumnTranslation(
            "kontrola_dochazky",
            {
                "MISSING_BREAK_RETURN": "Chybí návrat ze sledované přestávky",
                "MISSING_DEPARTURE": "Chybí skutečný odchod",
                "BREAKS_EXCEED_OVERTIME": "Denní sledované přestávky převyšují přesčas",
            },
        )
    },
    "position_transfers": {
        "month": ColumnTranslation("mesic", {"YEAR_TOTAL": "CELKEM ZA ROK"})
    },
}


def translate_columns(
    df: DataFrame, wordings: Mapping[str, ColumnTranslation]
) -> DataFrame:
    """Apply the given column translations, leaving all other headers and values unchanged."""
    dtypes = dict(df.dtypes)
    for name, translation in wordings.items():
        if name not in dtypes:
            raise TranslationError(f"there is no column {name!r} among {df.columns}")
        if translation.texts and dtypes[name] != "string":
            raise TranslationError(
                f"{name!r} holds {dtypes[name]}, so it has no texts to replace"
            )
    all_translations = {
        name: wordings.get(name, ColumnTranslation(name)) for name in df.columns
    }
    if len(
        {translation.heading.lower() for translation in all_translations.values()}
    ) < len(all_translations):
        raise TranslationError(
            f"two of the columns {df.columns} would get the same heading"
        )
    return df.select(
        *(
            translation.applied_to(df[name])
            for name, translation in all_translations.items()
        )
    )


def localized_report_export(
    spark: SparkSession,
    source: Source,
    *,
    folder: Location | None = None,
    as_of: datetime = AS_OF,
    reports: Sequence[str] = tuple(REPORTS),
    overrides: Mapping[str, Any] | None = None,
    wordings: ReportTranslations = CZECH_TRANSLATIONS,
) -> DataFrame:
    """Export localized reports as CSV to ``<folder>/<report>/version=N``.

    All rows and columns are written, and every value round-trips through ``read_csv``. Returns the
    value counts of each translated column in the exported files, to help spot missing translations.
    Inputs and translations (``wordings``) are validated before anything is written. See
    ``report_suite_run`` for the other parameters.
    """
    parameters = resolve_report_parameters(reports, as_of, overrides or {})
    if unknown_reports := set(wordings) - set(REPORTS):
        raise TranslationError(
            f"there are wordings for the unknown reports {sorted(unknown_reports)}"
        )
    check_tables(spark, source, get_input_tables(reports))
    root = Folder.given_or_new(spark, folder, "export")
    shared_source = SharedSource(spark, source)

    def build_report(name: str) -> DataFrame:
        df = REPORTS[name].build(spark, shared_source, **parameters[name])
        return translate_columns(df, wordings.get(name, {}))

    def export_report(name: str, df: DataFrame) -> DataFrame:
        version = (root / name).next_version()
        with version.publishing() as staging:
            write_csv(df, staging)
        return read_csv(spark, version, df.schema)

    report_dfs = for_each_report(spark, build_report, parameters)
    exported_dfs = run_concurrently(
        spark,
        *(partial(export_report, *report) for report in zip(parameters, report_dfs)),
    )
    counts = [
        _value_counts(df, name, translation.heading)
        for name, df in zip(parameters, exported_dfs)
        for translation in wordings.get(name, {}).values()
    ]
    return union_all(*counts) if counts else spark.createDataFrame([], _SUMMARY_SCHEMA)


def _value_counts(df: DataFrame, report: str, header: str) -> DataFrame:
    # Headers are free text, so quote them to keep dots and backticks from being parsed as syntax.
    column = F.col(f"`{header.replace('`', '``')}`")
    return df.groupBy(
        F.lit(report).alias("report"),
        F.lit(header).alias("heading"),
        column.cast("string").alias("value"),
    ).agg(F.count("*").alias("row_count"))
