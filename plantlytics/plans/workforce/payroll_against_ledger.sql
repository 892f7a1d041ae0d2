WITH contracted AS (
    SELECT cost_center_id, make_date(2026, number, 1) AS "month", id AS person_id,
           list_sum([job.wage + coalesce(job.wage_variable_component1, 0)
                              + coalesce(job.wage_variable_component2, 0)
                     FOR job IN contract.job_positions]) AS pay
    FROM people, unnest(contracts) AS held(contract), range(1, 13) AS months(number)
    WHERE NOT contract.deleted
      AND (contract.valid_from > "month" OR contract.valid_to < "month") IS NOT TRUE
), booked AS (
    SELECT cost_center_id, date_trunc('month', "time")::DATE AS "month",
           coalesce(debit_amount, 0) - coalesce(credit_amount, 0) AS amount
    FROM accounting_moves JOIN code_lists ON kind = 'ACCOUNT' AND id = account_id
    WHERE NOT deleted AND code[:2] = '52' AND year("time") = 2026
)
SELECT cost_center_id, "month", count(DISTINCT person_id) AS headcount,
       coalesce(sum(pay), 0) AS contract_pay, coalesce(sum(amount), 0) AS ledger_wages,
       ledger_wages - contract_pay AS difference
FROM (FROM contracted UNION ALL BY NAME FROM booked)
GROUP BY cost_center_id, "month"
