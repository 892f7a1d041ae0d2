SELECT stock_id, goods_id, nullif(trim("position", ' '), '') AS "position",
       sum(quantity) AS on_hand, count(*) AS move_count, max(moved_at) AS last_moved_at,
       (DATE '2026-12-15' - max(moved_at)::DATE)::INT AS idle_days
FROM stock_moves
WHERE goods_id IS NOT NULL AND quantity <> 0 AND moved_at <= TIMESTAMP '2026-12-15 12:00'
GROUP BY 1, 2, 3
HAVING on_hand <> 0
