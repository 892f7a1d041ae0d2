-- uses: operation_where_used, order_items
WITH pairs AS (
    SELECT batch.id AS batch_id, sales_order_id, ordered.id AS linked_batch_id, depth,
           abs(epoch_us(ordered.created_at) - epoch_us(batch.created_at)) AS distance
    FROM batches batch
    JOIN (FROM operation_where_used UNION SELECT goods_id, goods_id, 0 FROM batches)
        USING (goods_id)
    JOIN batches ordered ON ordered.goods_id = ancestor_id
    JOIN order_items ON item_id = ordered.sales_order_item_id AND live
)
SELECT * EXCLUDE (distance),
       (round(distance / 8640e6)::BIGINT * 0.1)::DECIMAL(18, 1) AS days_difference
FROM pairs
WHERE distance <= 180 * 86400000000
QUALIFY row_number() OVER (PARTITION BY batch_id
                           ORDER BY depth, distance, sales_order_id DESC, linked_batch_id) = 1
