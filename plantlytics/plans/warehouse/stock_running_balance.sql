SELECT id, goods_id, moved_at, quantity,
       sum(quantity) OVER (PARTITION BY goods_id ORDER BY moved_at, id) AS goods_balance,
       sum(quantity) OVER (PARTITION BY goods_id, stock_id, nullif(trim("position", ' '), '')
                           ORDER BY moved_at, id) AS position_balance,
       position_balance < 0 AND position_balance - quantity >= 0 AS turns_negative
FROM stock_moves
WHERE goods_id IS NOT NULL AND quantity IS NOT NULL AND moved_at IS NOT NULL
