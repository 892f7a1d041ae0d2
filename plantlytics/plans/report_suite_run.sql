-- uses: attendance_reconciliation, cost_center_expenses, budget_drawdown, overtime_register
-- uses: payroll_roster, labor_variance, labor_variance_by_order, position_transfers
SELECT report, TIMESTAMP '2026-12-15 12:00' AS as_of, row_count
FROM (SELECT 'attendance_reconciliation' AS report, count(*) AS row_count
      FROM attendance_reconciliation
      UNION ALL SELECT 'cost_center_expenses', count(*) FROM cost_center_expenses
      UNION ALL SELECT 'budget_drawdown', count(*) FROM budget_drawdown
      UNION ALL SELECT 'overtime_register', count(*) FROM overtime_register
      UNION ALL SELECT 'overtime_net_hours', count(*) FROM overtime_net_hours
      UNION ALL SELECT 'payroll_roster', count(*) FROM payroll_roster
      UNION ALL SELECT 'labor_variance', count(*) FROM labor_variance
      UNION ALL SELECT 'labor_variance_by_order', count(*) FROM labor_variance_by_order
      UNION ALL SELECT 'position_transfers', count(*) FROM position_transfers)
