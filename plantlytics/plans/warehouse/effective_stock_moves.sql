SELECT id, stock_document_id, stock_id, goods_id, batch_id, reserving_batch_id,
       trim("position", ' ') AS "position", quantity, moved_at
FROM stock_moves move
ANTI JOIN stock_moves reversal ON reversal.cancelled_stock_move_id = move.id
WHERE document_type = 'TRANSFER' AND year(moved_at) IN (2025, 2026)
  AND stock_document_id IS NOT NULL AND quantity <> 0 AND trim("position", ' ') <> ''
  AND cancelled_stock_move_id IS NULL AND (cancelled_quantity <> 0) IS NOT TRUE
