WITH months AS (
    SELECT account_id, date_trunc('month', "time")::DATE AS "month",
           sum(coalesce(debit_amount, 0)) AS debit, sum(coalesce(credit_amount, 0)) AS credit
    FROM accounting_moves
    WHERE NOT deleted AND "time" IS NOT NULL
    GROUP BY ALL
), closed AS (
    SELECT *, sum(debit - credit) OVER (PARTITION BY account_id ORDER BY "month") AS closing
    FROM months
)
SELECT account_id, "month", code AS account_number, closing - debit + credit AS opening,
       debit, credit, closing
FROM closed LEFT JOIN code_lists ON kind = 'ACCOUNT' AND id = account_id
