-- uses: explained_postings
SELECT center_id, reason, count(*) AS move_count, sum(coalesce(debit_amount, 0)) AS debit,
       sum(coalesce(debit_amount, 0) - coalesce(credit_amount, 0)) AS net_amount
FROM explained_postings
GROUP BY ALL
