-- uses: order_candidates, plan_number_candidates, nearest_batch_candidate
WITH candidates AS (
    FROM order_candidates
    UNION ALL BY NAME
    SELECT batch.id AS batch_id, sales_order_id, 5 AS priority, depth,
           coalesce(abs(epoch_us(sale.created_at) - epoch_us(batch.created_at)), 0) AS gap
    FROM batches batch
    JOIN plan_number_candidates USING (goods_id)
    JOIN sales_orders sale ON sale.id = sales_order_id
    UNION ALL BY NAME
    SELECT *, 6 AS priority FROM nearest_batch_candidate
)
SELECT batch_id, sales_order_id, priority,
       ['DIRECT', 'PRODUCTION_CHAIN', 'PRODUCTION_CHAIN', 'PLANNING', 'BOM_PLAN',
        'BOM_TIME_ESTIMATE'][priority] AS assignment_type,
       depth AS assignment_depth, linked_batch_id, days_difference AS assignment_days_difference
FROM candidates
QUALIFY row_number() OVER (PARTITION BY batch_id
                           ORDER BY priority, depth, gap, sales_order_id DESC, linked_batch_id) = 1
