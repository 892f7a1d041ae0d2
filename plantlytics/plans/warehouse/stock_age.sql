-- Move by move, net of its reversals: a receipt remains as far as all the issues together have not
-- used it up.
WITH RECURSIVE moves AS (
    SELECT * FROM stock_moves WHERE moved_at <= TIMESTAMP '2026-12-15 12:00'
), chains AS (
    SELECT id, id AS original_id
    FROM moves
    WHERE cancelled_stock_move_id IS NULL OR cancelled_stock_move_id NOT IN (SELECT id FROM moves)
    UNION ALL
    SELECT moves.id, original_id FROM chains JOIN moves ON cancelled_stock_move_id = chains.id
), netted AS (
    SELECT original.id, original.moved_at, moves.goods_id, sum(moves.quantity) AS quantity
    FROM moves
    LEFT JOIN chains USING (id)
    JOIN moves original ON original.id = coalesce(original_id, moves.id)
    WHERE moves.goods_id IS NOT NULL AND moves.quantity <> 0
      AND original.document_type IS DISTINCT FROM 'TRANSFER'
    GROUP BY ALL
), receipts AS (
    SELECT goods_id, date_trunc('month', moved_at)::DATE AS "month",
           least(quantity,
                 sum(greatest(quantity, 0)) OVER (PARTITION BY goods_id ORDER BY moved_at, id)
                 + sum(least(quantity, 0)) OVER (PARTITION BY goods_id)) AS remaining
    FROM netted
)
SELECT goods_id, "month", datediff('month', "month", DATE '2026-12-15')::INT AS age_months,
       sum(remaining) AS on_hand
FROM receipts
WHERE remaining > 0
GROUP BY ALL
