-- uses: effective_stock_moves
SELECT stock_document_id, stock_id, goods_id, batch_id, reserving_batch_id,
       min(moved_at) AS first_moved_at,
       count_if(quantity < 0)::BIGINT AS outgoing_moves,
       count_if(quantity > 0)::BIGINT AS incoming_moves,
       count(DISTINCT "position") AS position_count,
       sum(quantity) AS net_quantity,
       CASE WHEN outgoing_moves = 0 THEN 'NO_OUTGOING'
            WHEN incoming_moves = 0 THEN 'NO_INCOMING'
            WHEN position_count = 1 THEN 'SAME_POSITION'
            WHEN abs(net_quantity) >= 0.000001 THEN 'UNBALANCED'
            ELSE 'BALANCED' END AS verdict
FROM effective_stock_moves
GROUP BY stock_document_id, stock_id, goods_id, batch_id, reserving_batch_id
