-- The whole report, worked out afresh from the moves known after each delivery.
WITH known AS (
    SELECT *, unnest(CASE WHEN moved_at >= '2026-07-01' THEN [3]
                          WHEN moved_at >= '2026-01-01' THEN [2, 3] ELSE [1, 2, 3] END) AS delivery
    FROM stock_moves
), transfers AS (
    SELECT delivery, stock_document_id, min(moved_at) AS dated, count_if(quantity < 0) AS taken
    FROM known move
    ANTI JOIN known reversal
        ON reversal.delivery = move.delivery AND reversal.cancelled_stock_move_id = move.id
    WHERE document_type = 'TRANSFER' AND year(moved_at) IN (2025, 2026)
      AND stock_document_id IS NOT NULL AND quantity <> 0 AND trim("position", ' ') <> ''
      AND cancelled_stock_move_id IS NULL AND (cancelled_quantity <> 0) IS NOT TRUE
    GROUP BY delivery, stock_document_id, stock_id, goods_id, batch_id, reserving_batch_id
    HAVING taken BETWEEN 1 AND count(*) - 1 AND count(DISTINCT trim("position", ' ')) >= 2
       AND abs(sum(quantity)) < 0.000001
)
SELECT delivery, year(dated)::INT AS "year", "month", sum(taken)::BIGINT AS outgoing_moves,
       count(DISTINCT stock_document_id) AS documents, count(*) AS items
FROM (SELECT *, unnest([strftime(dated, '%Y-%m'), 'YEAR_TOTAL']) AS "month" FROM transfers)
GROUP BY ALL
