-- uses: euro_rates
-- The quotient is rounded in whole numbers, because DuckDB divides decimals as doubles.
WITH rated AS (
    SELECT account_id, accounting_document_id, cost_center_id, "time",
           (coalesce(debit_amount, 0) - coalesce(credit_amount, 0))::DECIMAL(20, 4) AS amount,
           (SELECT first(rate ORDER BY valid_from DESC, rate DESC NULLS LAST) FROM euro_rates
            WHERE move.time >= valid_from AND move.time < valid_to) AS rate
    FROM accounting_moves move
    WHERE NOT deleted
)
SELECT *,
       (if(amount = 0, 0, sign(amount) * (
            (abs(amount * 10000)::HUGEINT * 2000000 // (rate * 1000000)::HUGEINT + sign(rate)) // 2
        ))::DECIMAL(28, 0) * 0.0001)::DECIMAL(28, 4) AS converted
FROM rated
