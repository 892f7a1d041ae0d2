-- uses: balanced_transfers, effective_stock_moves
WITH legs AS (
    SELECT [stock_document_id, stock_id, goods_id, batch_id, reserving_batch_id]::TEXT
               AS transfer, *
    FROM effective_stock_moves
    WHERE transfer IN (
        SELECT [stock_document_id, stock_id, goods_id, batch_id, reserving_batch_id]::TEXT
        FROM balanced_transfers)
), flows AS (
    SELECT taken.stock_id, taken.position AS from_position, put.position AS to_position,
           count(DISTINCT transfer) AS transfers, count(DISTINCT taken.goods_id) AS goods_count
    FROM legs taken JOIN legs put USING (transfer)
    WHERE taken.quantity < 0 AND put.quantity > 0 AND taken.position <> put.position
    GROUP BY ALL
)
SELECT there.*, coalesce(back.transfers, 0) AS return_transfers
FROM flows there
LEFT JOIN flows back ON back.stock_id IS NOT DISTINCT FROM there.stock_id
    AND back.from_position = there.to_position AND back.to_position = there.from_position
