-- uses: budget_drawdown
SELECT center_id, account_id, budget, spent, remaining, status, spent_converted, move_count,
       moves_without_rate
FROM budget_drawdown
