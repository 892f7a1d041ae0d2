"""Required columns for the 35 ERP source relations. Extra columns are allowed."""

_COLUMNS = {
    "people": "id firstname lastname cost_center_id",
    "person_contracts": "id person_id valid_from valid_to deleted",
    "person_contract_job_positions": "person_contract_id job_position_id",
    "job_positions": """id name name_in_contract wage wage_variable_component1
        wage_variable_component2""",
    "attendance_records": "id person_id type time is_break ip_address created_at updated_at",
    "work_records": """id person_id batch_id stage_id workflow_operation_id started_at finished_at
        created_at quantity worker_minutes effectiveness_standard_time_minutes delivery_bill_id
        delivery_bill_package_id deleted""",
    "activities": "person_id operation_id batch_id started_at finished_at deleted",
    "batch_work_evidence": """id person_id batch_id stage_id started_at finished_at count
        standard_time_minutes deleted""",
    "process_executions": "id process_definition_id entity_id created_at free_attributes",
    "process_step_executions": """process_execution_id process_step_definition_id started_at
        finished_at created_at updated_at""",
    "process_step_definitions": "id type",
    "enum_values": "enum_id code label",
    "accounting_moves_v": """account_id accounting_document_id cost_center_id time text
        debit_amount credit_amount deleted""",
    "accounts": "id number name free_attributes",
    "accounting_documents": """id document_number received_document_number
        accounting_document_type_id address_id issue_date due_date deleted""",
    "accounting_document_types": "id name",
    "addresses": "id name company_id",
    "companies": "id name",
    "cost_centers": "id code name",
    "currency_rates": "currency_id valid_from valid_to imported_rate fixed_rate",
    "stages": "id stage_group_id shortcut",
    "stage_groups": "id name",
    "batches": """id number goods_id production_batch sales_order_item_id consuming_sales_order_ids
        root_batch_id repairing_batch_id created_at finished_at""",
    "goods": "id code name workflow_id free_attributes",
    "used_batches_evidence": "used_batch_id using_batch_id deleted",
    "batch_repairs_evidence": "repair_batch_id batch_id",
    "batch_serial_numbers": "id batch_id serial_number",
    "bill_of_material_items": "goods_id part_goods_id ignored",
    "operation_bill_of_material_items": "goods_id workflow_operation_id",
    "workflow_operations": "id workflow_id deleted",
    "supply_demand_matches": """used_supply_id using_supply_id demand_id is_batch goods_id
        using_operation_id""",
    "sales_order_items": "id sales_order_id deleted",
    "sales_orders": "id created_at free_attributes",
    "stock_moves": """id stock_document_id stock_id goods_id batch_id reserving_batch_id position
        quantity moved_at cancelled_stock_move_id cancelled_quantity""",
    "stock_documents": "id type",
}

RELATIONS = {relation: columns.split() for relation, columns in _COLUMNS.items()}
