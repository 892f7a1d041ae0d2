-- uses: balanced_transfers
SELECT year(first_moved_at)::INT AS "year", "month",
       sum(outgoing_moves)::BIGINT AS outgoing_moves,
       count(DISTINCT stock_document_id) AS documents,
       count(*) AS items
FROM (SELECT *, unnest([strftime(first_moved_at, '%Y-%m'), 'YEAR_TOTAL']) AS "month"
      FROM balanced_transfers)
GROUP BY ALL
