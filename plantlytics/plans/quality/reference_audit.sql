-- uses: order_items
WITH keys(reference, ids, target) AS (
    SELECT 'attendance_records.person_id', list(person_id), 'people' FROM attendance_records
    UNION ALL SELECT 'work_records.person_id', list(person_id), 'people' FROM work_records
    UNION ALL SELECT 'work_records.batch_id', list(batch_id), 'batches' FROM work_records
    UNION ALL SELECT 'work_records.stage_id', list(stage_id), 'STAGE' FROM work_records
    UNION ALL SELECT 'accounting_moves.account_id', list(account_id), 'ACCOUNT'
              FROM accounting_moves
    UNION ALL SELECT 'accounting_moves.cost_center_id', list(cost_center_id), 'COST_CENTER'
              FROM accounting_moves
    UNION ALL SELECT 'accounting_moves.accounting_document_id', list(accounting_document_id),
                     'documents' FROM accounting_moves
    UNION ALL SELECT 'batches.goods_id', list(goods_id), 'goods' FROM batches
    UNION ALL SELECT 'batches.sales_order_item_id', list(sales_order_item_id), 'items' FROM batches
    UNION ALL SELECT 'supply_demand_matches.demand_id', list(demand_id), 'items'
              FROM supply_demand_matches
    UNION ALL SELECT 'stock_moves.batch_id', list(batch_id), 'batches' FROM stock_moves
    UNION ALL SELECT 'stock_moves.cancelled_stock_move_id', list(cancelled_stock_move_id), 'moves'
              FROM stock_moves
), known(target, id) AS (
    SELECT kind, id FROM code_lists
    UNION ALL SELECT 'people', id FROM people
    UNION ALL SELECT 'batches', id FROM batches
    UNION ALL SELECT 'documents', id FROM accounting_documents
    UNION ALL SELECT 'goods', id FROM goods
    UNION ALL SELECT 'items', item_id FROM order_items
    UNION ALL SELECT 'moves', id FROM stock_moves
), dangling AS (
    SELECT reference, count(id) AS uses, count(DISTINCT id) AS different
    FROM (SELECT reference, target, unnest(ids) AS id FROM keys) ANTI JOIN known USING (target, id)
    GROUP BY ALL
)
SELECT reference, coalesce(len(ids), 0) AS row_count,
       coalesce(len(ids) - list_count(ids), 0) AS null_rows,
       coalesce(uses, 0) AS dangling_rows, coalesce(different, 0) AS dangling_ids
FROM keys LEFT JOIN dangling USING (reference)
