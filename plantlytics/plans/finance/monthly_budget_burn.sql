-- uses: yearly_budgets
WITH burn AS (
    SELECT center_id, line.account_id, budget, make_date(2026, number, 1) AS "month",
           coalesce(sum(amount) FILTER (month("time") = number), 0) AS spent,
           coalesce(sum(amount) FILTER (month("time") <= number), 0) AS spent_to_date
    FROM (SELECT *, unnest(range(1, 13)) AS number FROM yearly_budgets) line
    LEFT JOIN (SELECT *, coalesce(debit_amount, 0) - coalesce(credit_amount, 0) AS amount
               FROM accounting_moves WHERE NOT deleted AND year("time") = 2026) move
        ON cost_center_id = center_id AND move.account_id = line.account_id
    GROUP BY center_id, line.account_id, budget, number
)
SELECT * EXCLUDE (budget), (budget - spent_to_date)::DECIMAL(38, 4) AS remaining,
       spent_to_date > budget AND count_if(spent_to_date > budget)
           OVER (PARTITION BY center_id, account_id ORDER BY "month") = 1 AS first_exceeded
FROM burn
