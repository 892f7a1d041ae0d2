import csv
from datetime import date, timedelta
from decimal import Decimal

import pytest

from plantlytics.cli import main, parse_parameters
from plantlytics.jobs import JOBS
from plantlytics.plans.quality.findings import refuse_findings
from plantlytics.plans.workforce.attendance import WorkdayRules
from plantlytics.sources.schemas import SCHEMAS
from tests.rows import entry, move, person
from tests.support import serialize_json, parse_timestamp


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(JOBS)
    assert all(description.endswith(".") for description in descriptions.values())


def test_describe_shows_parameters(capsys):
    main(["describe", "budget_drawdown"])
    assert "currency = EUR" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "settings", "expected"),
    [
        (
            "labor_variance",
            ["as_of=2026-03-02T12:00", "days=7"],
            [parse_timestamp("12:00"), 7],
        ),
        (
            "position_transfers",
            ["end=2026-01-01", "tolerance=0.1"],
            [date(2026, 1, 1), Decimal("0.1")],
        ),
        ("cost_center_expenses", ["excluded_prefixes=521,524"], [("521", "524")]),
        ("budget_drawdown", ["on_unreadable=refuse"], [refuse_findings]),
        (
            "attendance_reconciliation",
            ["rules.lunch=45m", "rules.day_start=5.5h"],
            [
                WorkdayRules(
                    day_start=timedelta(minutes=330), lunch=timedelta(minutes=45)
                )
            ],
        ),
    ],
)
def test_parameter_types_are_inferred_from_defaults(job, settings, expected):
    assert (
        list(parse_parameters(JOBS[job].__kwdefaults__, settings).values()) == expected
    )


@pytest.mark.parametrize(
    "setting", ["lunch=45m", "rules=45m", "rules.lunch=45", "rules.tea=5m"]
)
def test_invalid_parameter_exits_with_usage_error(setting, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            ["run", "attendance_reconciliation", "--source", "unread", "--set", setting]
        )
    assert "plantlytics:" in capsys.readouterr().err


def test_run_writes_output_and_refuses_to_overwrite(make_source, tmp_path):
    source = make_source(stock_moves=[move(1, "A", -1), move(2, "B", 1)])
    command = ["run", "position_transfers", "--source", source, "--format", "csv"]
    main([*command, "--output", str(tmp_path / "out")])
    with pytest.raises(SystemExit, match="2"):
        main([*command, "--output", str(tmp_path / "out")])

    files = sorted(tmp_path.glob("out/*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [row["month"] for row in rows] == ["2026-01", "YEAR_TOTAL"]


def test_suite_publishes_selected_reports(odd_source, tmp_path, capsys):
    path_args = ["--source", odd_source, "--output", str(tmp_path)]
    main(["suite", *path_args, "--as-of", "now", "--reports", "payroll_roster"])
    assert "payroll_roster" in capsys.readouterr().out
    assert [path.name for path in tmp_path.iterdir()] == ["payroll_roster"]


def test_load_commands_ingest_ledger_and_punch_files(make_source, tmp_path, capsys):
    source = make_source(people=[person(1)], code_lists=[entry(2, "ACCOUNT")])
    export_dir = tmp_path / "export"
    inbox_dir = tmp_path / "inbox"
    export_dir.mkdir()
    inbox_dir.mkdir()
    header = ",".join(SCHEMAS["accounting_moves"])
    (export_dir / "march.csv").write_text(
        f"{header}\n2,,,2026-03-02 08:00:00,,12.5,,false\n"
    )
    (inbox_dir / "gate.jsonl").write_text(
        serialize_json(id=1, person_id=9, type="LEAVE", time="2026-03-02")
    )

    common_args = ["--source", source, "--store"]
    main(
        [
            "load-ledger",
            *common_args,
            f"{tmp_path}/ledger",
            "--files",
            str(export_dir),
            "--export",
            "march",
        ]
    )
    main(
        ["load-punches", *common_args, f"{tmp_path}/punches", "--inbox", str(inbox_dir)]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|ACCEPTED|2026-03-01|1|12.5000|" in stdout
    assert "|UNKNOWN_PERSON|2026-03-01|1|" in stdout
