"""Command-line interface."""

import argparse
import dataclasses
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from plantlytics.jobs import JOBS
from plantlytics.plans.export import (
    CZECH_TRANSLATIONS,
    ColumnTranslation,
    TranslationError,
    ReportTranslations,
    localized_report_export,
)
from plantlytics.plans.quality import findings
from plantlytics.plans.suite import REPORTS, profile_reports, report_suite_run
from plantlytics.session import create_session
from plantlytics.sources.csv_files import CSV_DIALECT
from plantlytics.sources.erp import ErpSource
from plantlytics.sources.folders import Folder
from plantlytics.sources.ledger_files import LedgerStore
from plantlytics.sources.punch_files import PunchStore
from plantlytics.sources.tables import InputError, Source, read_table

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
_FINDING_HANDLERS = {
    "log": findings.log_findings,
    "refuse": findings.refuse_findings,
    "ignore": findings.ignore_findings,
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": CSV_DIALECT | _TIMESTAMP_OPTIONS,
}


class UsageError(ValueError):
    """Raised when a command-line parameter is unknown or cannot be parsed."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, reusing the caller's SparkSession if provided."""
    parser = _build_parser()
    arguments = parser.parse_args(argv, argparse.Namespace(spark=spark))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("plantlytics").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (
        UsageError,
        InputError,
        TranslationError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def parse_parameters(
    defaults: dict[str, Any], settings: Sequence[str]
) -> dict[str, Any]:
    """Parse ``name=value`` or ``name.field=value`` settings into the types of their defaults."""
    overrides = {}
    for setting in settings:
        path, _, text = setting.partition("=")
        name, _, field = path.partition(".")
        if name not in defaults:
            raise UsageError(
                f"unknown parameter {name!r}; choose from {sorted(defaults)}"
            )
        current = overrides.get(name, defaults[name])
        try:
            if field:
                value = _parse_as_type_of(getattr(current, field), text)
                overrides[name] = dataclasses.replace(current, **{field: value})
            else:
                overrides[name] = _parse_as_type_of(current, text)
        except (ValueError, ArithmeticError, AttributeError, KeyError) as error:
            raise UsageError(f"cannot read {setting!r}: {error}") from error
    return overrides


def _parse_as_type_of(default: Any, text: str) -> Any:
    match default:
        case datetime():
            return _parse_datetime(text)
        case date():
            return date.fromisoformat(text)
        case timedelta() if duration_match := re.fullmatch(r"([\d.]+)([smhd])", text):
            return timedelta(
                **{_DURATION_UNITS[duration_match[2]]: float(duration_match[1])}
            )
        case int() | float() | Decimal():
            return type(default)(text)
        case tuple():
            return tuple(text.split(",")) if text else ()
        case str() | None:
            return text
        case _ if callable(default):
            return _FINDING_HANDLERS[text]
    raise ValueError(f"expected something like {default!r}")


def _parse_datetime(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


def _read_translations(path: str) -> ReportTranslations:
    try:
        return {
            report: {
                column: ColumnTranslation(**translation)
                for column, translation in columns.items()
            }
            for report, columns in json.loads(
                Path(path).read_text(encoding="utf-8")
            ).items()
        }
    except (OSError, ValueError, TypeError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _get_job_defaults(*jobs: Callable) -> dict[str, Any]:
    return {
        name: value
        for job in jobs
        for name, value in (job.__kwdefaults__ or {}).items()
    }


def _create_session_and_source(
    arguments: argparse.Namespace,
) -> tuple[SparkSession, Source]:
    spark = arguments.spark or create_session()
    return spark, arguments.source or ErpSource.in_folder(spark, arguments.relations)


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _describe_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    print(inspect.getdoc(job), end="\n\n")
    for name, default in _get_job_defaults(job).items():
        print(f"  {name} = {getattr(default, '__name__', default)}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    parameters = parse_parameters(_get_job_defaults(job), arguments.set)
    spark, source = _create_session_and_source(arguments)
    if arguments.output is None:
        job(spark, source, **parameters).show(truncate=False)
        return
    with Folder(spark, arguments.output).publishing() as staging:
        writer = job(spark, source, **parameters).write
        writer.save(staging.path, arguments.format, **_FORMAT_OPTIONS[arguments.format])


def _publish_reports(
    job: Callable[..., DataFrame], arguments: argparse.Namespace, **job_kwargs: Any
) -> None:
    defaults = _get_job_defaults(*(REPORTS[name].build for name in arguments.reports))
    overrides = parse_parameters(defaults, arguments.set)
    _show_summary(
        job(
            *_create_session_and_source(arguments),
            folder=arguments.output,
            as_of=arguments.as_of,
            reports=arguments.reports,
            overrides=overrides,
            **job_kwargs,
        )
    )


def _run_suite(arguments: argparse.Namespace) -> None:
    _publish_reports(report_suite_run, arguments, republish=arguments.republish)


def _run_export(arguments: argparse.Namespace) -> None:
    _publish_reports(localized_report_export, arguments, wordings=arguments.wordings)


def _run_profile(arguments: argparse.Namespace) -> None:
    spark = arguments.spark or create_session()
    _show_summary(profile_reports(spark, arguments.folder, arguments.reports))


def _load_ledger(arguments: argparse.Namespace) -> None:
    spark, source = _create_session_and_source(arguments)
    store = LedgerStore(spark, arguments.store)
    store.load(arguments.export, arguments.files, source)
    _show_summary(store.summary())


def _load_punches(arguments: argparse.Namespace) -> None:
    spark, source = _create_session_and_source(arguments)
    store = PunchStore(spark, arguments.store)
    store.load(arguments.inbox, read_table(spark, source, "people"))
    _show_summary(store.summary())


def _show_summary(summary_df: DataFrame) -> None:
    summary_df.orderBy(*summary_df.columns).show(1000, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plantlytics", description="Plant analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    job, source, settings, reports, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    job.add_argument("job", choices=JOBS, metavar="job")
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="the folder of the input tables")
    source_group.add_argument(
        "--relations", help="or a folder of the ERP's own relations, as Parquet"
    )
    settings.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, like year=2025, rules.lunch=45m or centers.codes=510,520",
    )
    reports.add_argument("--reports", nargs="+", choices=REPORTS, default=list(REPORTS))
    output.add_argument(
        "--output", required=True, help="the folder of the published reports"
    )
    output.add_argument(
        "--as-of", required=True, type=_parse_datetime, help="a timestamp, or 'now'"
    )
    publish_parents = (source, settings, reports, output)

    add_command("list", _list_jobs, "list the jobs")
    add_command(
        "describe", _describe_job, "say what a job does, and list its parameters", job
    )

    run = add_command("run", _run_job, "run one job", job, source, settings)
    run.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    run.add_argument("--format", choices=_FORMAT_OPTIONS, default="parquet")

    suite = add_command(
        "suite", _run_suite, "publish the standard reports", *publish_parents
    )
    suite.add_argument(
        "--republish", action="store_true", help="also those that are up to date"
    )

    export = add_command(
        "export", _run_export, "write the standard reports as CSV", *publish_parents
    )
    export.add_argument(
        "--wordings",
        type=_read_translations,
        default=CZECH_TRANSLATIONS,
        help="a JSON file of headings and texts",
    )

    profile = add_command(
        "profile", _run_profile, "count the values in published reports", reports
    )
    profile.add_argument("folder", help="the output of the command suite")

    ledger = add_command(
        "load-ledger", _load_ledger, "load a ledger export in CSV", source
    )
    ledger.add_argument(
        "--files", required=True, help="the folder of the export's files"
    )
    ledger.add_argument(
        "--export", required=True, help="its name; loading it again replaces it"
    )
    ledger.add_argument(
        "--store", required=True, help="the folder of the loaded ledger"
    )

    punches = add_command(
        "load-punches", _load_punches, "load new JSON-lines punch files", source
    )
    punches.add_argument(
        "--inbox", required=True, help="the folder that the files arrive in"
    )
    punches.add_argument(
        "--store", required=True, help="the folder of the loaded punches"
    )
    return parser
