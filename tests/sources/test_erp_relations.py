"""Test that reports are unchanged after a round trip through the normalized ERP relations."""

import shutil
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from plantlytics.cli import main
from plantlytics.plans.suite import REPORTS, read_report, report_suite_run
from plantlytics.plans.workforce.payroll import payroll_roster
from plantlytics.sources.changes import fingerprint
from plantlytics.sources.erp import ErpSource
from plantlytics.sources.schemas import SCHEMAS
from plantlytics.sources.tables import InputError, check_tables
from plantlytics.specifications import build_specification_query
from tests.odd_plant import generate_edge_case_tables
from tests.support import assert_results_equal, collect_result, run_duckdb_query


def unnest_sql(table, array_column, foreign_key):
    return f"SELECT id AS {foreign_key}, line.* FROM {table}, unnest({array_column}) AS listed(line)"


def select_by_kind_sql(kind, columns, table="code_lists"):
    return f"SELECT {columns} FROM {table} WHERE kind = '{kind}'"


CONTRACTS_SQL = """(SELECT id AS person_id, id * 10 + place AS contract_id, contract
                FROM people, unnest(contracts) WITH ORDINALITY AS listed(contract, place))"""
POSITIONS_SQL = f"""(SELECT contract_id, contract_id * 10 + place AS position_id, job
                 FROM {CONTRACTS_SQL},
                      unnest(contract.job_positions) WITH ORDINALITY AS listed(job, place)
                 WHERE job IS NOT NULL)"""
OPERATIONS_SQL = """(SELECT id * 10 + place AS operation_id, workflow_id, operation
                 FROM goods, unnest(operations) WITH ORDINALITY AS listed(operation, place))"""
STEPS_SQL = f"({unnest_sql('process_executions', 'steps', 'process_execution_id')})"

RELATIONS = {
    "people": "SELECT * EXCLUDE (contracts) FROM people",
    "person_contracts": f"""SELECT contract_id AS id, person_id, contract.valid_from,
        contract.valid_to, contract.deleted FROM {CONTRACTS_SQL}""",
    "person_contract_job_positions": f"""SELECT contract_id AS person_contract_id,
        position_id AS job_position_id FROM {POSITIONS_SQL}""",
    "job_positions": f"SELECT position_id AS id, job.* EXCLUDE (id) FROM {POSITIONS_SQL}",
    "attendance_records": "FROM attendance_records",
    "work_records": select_by_kind_sql(
        "WORK",
        """* EXCLUDE (kind) RENAME (operation_id AS workflow_operation_id,
           standard_minutes AS effectiveness_standard_time_minutes)""",
        "work_records",
    ),
    "batch_work_evidence": select_by_kind_sql(
        "EVIDENCE",
        "* EXCLUDE (kind) RENAME (quantity AS count, standard_minutes AS standard_time_minutes)",
        "work_records",
    ),
    "activities": select_by_kind_sql(
        "ACTIVITY",
        "person_id, operation_id, batch_id, started_at, finished_at, deleted",
        "work_records",
    ),
    "process_executions": "SELECT * EXCLUDE (steps) FROM process_executions",
    "process_step_executions": f"""SELECT * EXCLUDE (type),
        length(type) AS process_step_definition_id FROM {STEPS_SQL}""",
    "process_step_definitions": f"SELECT DISTINCT length(type) AS id, type FROM {STEPS_SQL}",
    "enum_values": """SELECT lower(kind) AS enum_id, code, first(name ORDER BY id) AS label
        FROM code_lists WHERE kind LIKE '%REASON' GROUP BY ALL""",
    "accounting_moves_v": "FROM accounting_moves",
    "accounts": select_by_kind_sql(
        "ACCOUNT", "id, code AS number, name, free_attributes"
    ),
    "accounting_documents": """SELECT * EXCLUDE (address_name, company_id, company_name)
        REPLACE (id AS address_id) FROM accounting_documents""",
    "accounting_document_types": select_by_kind_sql("DOCUMENT_TYPE", "id, name"),
    "addresses": "SELECT id, address_name AS name, -id AS company_id FROM accounting_documents",
    "companies": "SELECT -id AS id, company_name AS name FROM accounting_documents",
    "cost_centers": select_by_kind_sql("COST_CENTER", "id, code, name"),
    "currency_rates": select_by_kind_sql(
        "RATE", "code AS currency_id, valid_from, valid_to, imported_rate, fixed_rate"
    ),
    "stages": select_by_kind_sql(
        "STAGE", "id, parent_id AS stage_group_id, code AS shortcut"
    ),
    "stage_groups": select_by_kind_sql("STAGE_GROUP", "id, name"),
    "batches": "SELECT * EXCLUDE (used_batches, repair_batch_ids, serial_numbers) FROM batches",
    "goods": "SELECT * EXCLUDE (bom, operations) FROM goods",
    "used_batches_evidence": unnest_sql("batches", "used_batches", "using_batch_id"),
    "batch_repairs_evidence": """SELECT id AS batch_id,
        unnest(repair_batch_ids) AS repair_batch_id FROM batches""",
    "batch_serial_numbers": unnest_sql("batches", "serial_numbers", "batch_id"),
    "bill_of_material_items": unnest_sql("goods", "bom", "goods_id"),
    "operation_bill_of_material_items": f"""SELECT operation_id AS workflow_operation_id,
        unnest(operation.component_ids) AS goods_id FROM {OPERATIONS_SQL}""",
    "workflow_operations": f"""SELECT operation_id AS id, workflow_id, operation.deleted
        FROM {OPERATIONS_SQL}""",
    "supply_demand_matches": "FROM supply_demand_matches",
    "sales_order_items": unnest_sql("sales_orders", "order_items", "sales_order_id"),
    "sales_orders": "SELECT * EXCLUDE (order_items) FROM sales_orders",
    "stock_moves": "SELECT * EXCLUDE (document_type) FROM stock_moves",
    "stock_documents": """SELECT DISTINCT stock_document_id AS id, document_type AS type
        FROM stock_moves""",
}


@pytest.fixture(scope="module")
def tables(make_source):
    """Build the edge-case tables with a single type per stock document, as the ERP requires."""
    rows_by_table = generate_edge_case_tables()
    for move in rows_by_table["stock_moves"]:
        move["document_type"] = (
            "ISSUE" if move["stock_document_id"] in (1, 2, 3) else "TRANSFER"
        )
    return make_source(**rows_by_table)


@pytest.fixture(scope="module")
def relations(tables, tmp_path_factory):
    relations_dir = tmp_path_factory.mktemp("erp")
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{tables}/{table}.parquet'"
            )
        for relation, query in RELATIONS.items():
            connection.execute(
                f"COPY ({query}) TO '{relations_dir}/{relation}.parquet'"
            )
    return str(relations_dir)


@pytest.fixture(scope="module")
def erp(spark, relations):
    return ErpSource.in_folder(spark, relations)


@pytest.fixture(scope="module")
def exported(erp, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exported")
    erp.export(export_dir)
    return str(export_dir)


def test_exported_tables_match_declared_schemas(spark, exported):
    check_tables(spark, exported, SCHEMAS)


@pytest.mark.parametrize("report", [*REPORTS, "operation_where_used"])
def test_report_is_unchanged_after_round_trip(tables, exported, report):
    assert_results_equal(
        run_duckdb_query(exported, build_specification_query(report)),
        run_duckdb_query(tables, build_specification_query(report)),
    )


def test_job_runs_directly_on_relations(spark, erp, tables):
    expected = run_duckdb_query(tables, build_specification_query("payroll_roster"))
    assert_results_equal(collect_result(payroll_roster(spark, erp)), expected)


def test_cli_publishes_reports_from_relations(spark, relations, tables, tmp_path):
    main(
        [
            "suite",
            "--relations",
            relations,
            "--output",
            str(tmp_path),
            "--as-of=2026-12-15T12:00",
        ]
    )
    for report in REPORTS:
        expected = run_duckdb_query(tables, build_specification_query(report))
        assert_results_equal(
            collect_result(read_report(spark, tmp_path, report)), expected
        )


@pytest.mark.parametrize(
    ("relation", "column"), [("activities", "deleted"), ("work_records", "batch_id")]
)
def test_missing_column_raises_before_writing(
    spark, relations, tmp_path, relation, column
):
    def read_relation(name):
        df = spark.read.parquet(f"{relations}/{name}.parquet")
        return df.drop(column) if name == relation else df

    with pytest.raises(InputError, match=f"{relation} lacks {column}"):
        report_suite_run(spark, ErpSource(read_relation), folder=tmp_path)
    assert not list(tmp_path.iterdir())


def test_missing_relation_error_includes_relation_name(spark, tmp_path):
    with pytest.raises(InputError, match="relation stock_moves is missing"):
        check_tables(spark, ErpSource.in_folder(spark, tmp_path), ["stock_moves"])


def test_fingerprint_detects_changed_relation_without_reading_rows(
    spark, relations, tmp_path
):
    relations_dir = Path(shutil.copytree(relations, tmp_path / "copy"))
    source = ErpSource.in_folder(spark, relations_dir)
    old_fingerprints = {
        table: fingerprint(spark, source, table) for table in ("stock_moves", "people")
    }
    # Deliberately corrupt the file so that any attempt to read its rows fails.
    (relations_dir / "stock_documents.parquet").write_bytes(b"no rows here")
    assert fingerprint(spark, source, "stock_moves") != old_fingerprints["stock_moves"]
    assert (
        fingerprint(spark, ErpSource.in_folder(spark, relations_dir), "people")
        == old_fingerprints["people"]
    )


def test_fingerprint_differs_for_sources_opened_before_and_after_new_file(
    spark, relations, tmp_path
):
    table = "attendance_records"
    arrow_table = pq.read_table(f"{relations}/{table}.parquet")
    table_dir = tmp_path / f"{table}.parquet"
    table_dir.mkdir()
    pq.write_table(arrow_table[:1], table_dir / "first.parquet")
    old_source = ErpSource.in_folder(spark, tmp_path)
    old_fingerprint = fingerprint(spark, old_source, table)
    pq.write_table(arrow_table[1:], table_dir / "rest.parquet")
    new_fingerprint = fingerprint(spark, ErpSource.in_folder(spark, tmp_path), table)
    assert new_fingerprint not in (
        old_fingerprint,
        fingerprint(spark, old_source, table),
    )
