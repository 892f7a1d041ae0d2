-- uses: yearly_budgets, converted_moves
WITH lines AS (
    SELECT center_id, account_id, max(budget) AS planned, coalesce(sum(amount), 0) AS actual,
           coalesce(sum(amount / rate), 0) AS in_euros, count(amount) AS move_count,
           count(*) FILTER (amount <> 0 AND rate IS NULL) AS moves_without_rate
    FROM (FROM yearly_budgets
          UNION ALL BY NAME
          SELECT cost_center_id AS center_id, account_id, amount, rate
          FROM converted_moves WHERE year("time") = 2026)
    GROUP BY ALL
)
SELECT center_id, account_id, 2026 AS "year", trim(code, ' ') AS center_code,
       center_code || '  ' || coalesce(title, '') AS cost_center,
       account_number, account_name, category,
       planned::DECIMAL(28, 2) AS budget,
       actual::DECIMAL(28, 2) AS spent,
       (planned - actual)::DECIMAL(28, 2) AS remaining,
       (100 * actual / nullif(planned, 0))::DECIMAL(38, 9)::DECIMAL(28, 2) AS spent_percent,
       CASE sign(planned - actual) WHEN -1 THEN 'EXCEEDED' WHEN 0 THEN 'EXHAUSTED'
            WHEN 1 THEN 'WITHIN_BUDGET' ELSE 'NOT_SET' END AS status,
       if(moves_without_rate = 0, in_euros, NULL)::DECIMAL(38, 8)::DECIMAL(28, 2)
           AS spent_converted,
       move_count, moves_without_rate
FROM lines JOIN managed_centers USING (center_id) JOIN budget_accounts USING (account_id)
