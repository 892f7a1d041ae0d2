SELECT reversal.id AS reversal_id, reversal.cancelled_stock_move_id AS original_id,
       CASE WHEN original.id IS NULL THEN 'ORPHAN'
            WHEN row_number() OVER (PARTITION BY original.id ORDER BY reversal.id) > 1
                THEN 'REPEATED'
            WHEN original.cancelled_stock_move_id IS NOT NULL THEN 'CHAINED'
            WHEN reversal.quantity + original.quantity = 0 THEN 'OK'
            ELSE 'QUANTITY_MISMATCH' END AS status,
       (reversal.quantity + original.quantity)::DECIMAL(38, 9) AS residual,
       strftime(reversal.moved_at, '%Y-%m') <> strftime(original.moved_at, '%Y-%m') AS other_month
FROM stock_moves reversal
LEFT JOIN stock_moves original ON original.id = reversal.cancelled_stock_move_id
WHERE reversal.cancelled_stock_move_id IS NOT NULL
