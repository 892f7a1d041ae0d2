"""Schemas for the twelve input tables.

A table's ``id`` is unique and non-null, and ``kind`` is non-null. Jobs assume no other constraints:
any other value may be null, a foreign key may have no match, and an end time may precede its start.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

ID = "bigint"
TEXT = "string"
JSON = "string"
FLAG = "boolean"
TIME = "timestamp_ntz"
MONEY = "decimal(19,4)"
RATE = "decimal(12,6)"
MINUTES = "decimal(14,4)"
QUANTITY = "decimal(24,9)"
IDS = f"array<{ID}>"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{column} {data_type}" for column, data_type in schema.items())


def _array_of_structs(**fields: str) -> str:
    return f"array<struct<{to_ddl(fields)}>>"


SCHEMAS: dict[str, Schema] = {
    "code_lists": {
        "id": ID,
        "kind": TEXT,
        "code": TEXT,
        "name": JSON,
        "parent_id": ID,
        "free_attributes": JSON,
        "valid_from": TIME,
        "valid_to": TIME,
        "imported_rate": RATE,
        "fixed_rate": RATE,
    },
    "people": {
        "id": ID,
        "firstname": TEXT,
        "lastname": TEXT,
        "cost_center_id": ID,
        "contracts": _array_of_structs(
            id=ID,
            valid_from="date",
            valid_to="date",
            deleted=FLAG,
            job_positions=_array_of_structs(
                id=ID,
                name=JSON,
                name_in_contract=TEXT,
                wage=MONEY,
                wage_variable_component1=MONEY,
                wage_variable_component2=MONEY,
            ),
        ),
    },
    "attendance_records": {
        "id": ID,
        "person_id": ID,
        "type": TEXT,
        "time": TIME,
        "is_break": FLAG,
        "ip_address": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    "work_records": {
        "id": ID,
        "kind": TEXT,
        "person_id": ID,
        "batch_id": ID,
        "stage_id": ID,
        "operation_id": ID,
        "started_at": TIME,
        "finished_at": TIME,
        "created_at": TIME,
        "quantity": QUANTITY,
        "worker_minutes": MINUTES,
        "standard_minutes": MINUTES,
        "delivery_bill_id": ID,
        "delivery_bill_package_id": ID,
        "deleted": FLAG,
    },
    "process_executions": {
        "id": ID,
        "process_definition_id": ID,
        "entity_id": ID,
        "created_at": TIME,
        "free_attributes": JSON,
        "steps": _array_of_structs(
            type=TEXT,
            started_at=TIME,
            finished_at=TIME,
            created_at=TIME,
            updated_at=TIME,
        ),
    },
    "accounting_documents": {
        "id": ID,
        "document_number": TEXT,
        "received_document_number": TEXT,
        "accounting_document_type_id": ID,
        "address_id": ID,
        "address_name": TEXT,
        "company_id": ID,
        "company_name": TEXT,
        "issue_date": "date",
        "due_date": "date",
        "deleted": FLAG,
    },
    "accounting_moves": {
        "account_id": ID,
        "accounting_document_id": ID,
        "cost_center_id": ID,
        "time": TIME,
        "text": JSON,
        "debit_amount": MONEY,
        "credit_amount": MONEY,
        "deleted": FLAG,
    },
    "goods": {
        "id": ID,
        "code": TEXT,
        "name": JSON,
        "workflow_id": ID,
        "free_attributes": JSON,
        "bom": _array_of_structs(part_goods_id=ID, ignored=FLAG),
        "operations": _array_of_structs(id=ID, deleted=FLAG, component_ids=IDS),
    },
    "sales_orders": {
        "id": ID,
        "created_at": TIME,
        "free_attributes": JSON,
        "order_items": _array_of_structs(id=ID, deleted=FLAG),
    },
    "batches": {
        "id": ID,
        "number": TEXT,
        "goods_id": ID,
        "production_batch": FLAG,
        "sales_order_item_id": ID,
        "consuming_sales_order_ids": IDS,
        "root_batch_id": ID,
        "repairing_batch_id": ID,
        "created_at": TIME,
        "finished_at": TIME,
        "used_batches": _array_of_structs(used_batch_id=ID, deleted=FLAG),
        "repair_batch_ids": IDS,
        "serial_numbers": _array_of_structs(id=ID, serial_number=TEXT),
    },
    "supply_demand_matches": {
        "used_supply_id": ID,
        "using_supply_id": ID,
        "demand_id": ID,
        "is_batch": FLAG,
        "goods_id": ID,
        "using_operation_id": ID,
    },
    "stock_moves": {
        "id": ID,
        "stock_document_id": ID,
        "document_type": TEXT,
        "stock_id": ID,
        "goods_id": ID,
        "batch_id": ID,
        "reserving_batch_id": ID,
        "position": TEXT,
        "quantity": QUANTITY,
        "moved_at": TIME,
        "cancelled_stock_move_id": ID,
        "cancelled_quantity": QUANTITY,
    },
}
