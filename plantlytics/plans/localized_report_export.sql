-- uses: attendance_reconciliation, budget_drawdown, overtime_net_hours, position_transfers
SELECT report, heading, "value", count(*) AS row_count
FROM (SELECT 'attendance_reconciliation' AS report, 'stav_dochazky' AS heading,
             if(status = 'OK', 'V pořádku', 'CHYBÍ DOCHÁZKA') AS "value"
      FROM attendance_reconciliation
      UNION ALL
      SELECT 'budget_drawdown', 'stav_rozpoctu',
             CASE status WHEN 'NOT_SET' THEN 'Nenastaveno'
                         WHEN 'EXCEEDED' THEN 'Překročeno'
                         WHEN 'EXHAUSTED' THEN 'Vyčerpáno'
                         WHEN 'WITHIN_BUDGET' THEN 'V rámci rozpočtu' ELSE status END
      FROM budget_drawdown
      UNION ALL
      SELECT 'overtime_net_hours', 'kontrola_dochazky',
             CASE status
                 WHEN 'MISSING_BREAK_RETURN' THEN 'Chybí návrat ze sledované přestávky'
                 WHEN 'MISSING_DEPARTURE' THEN 'Chybí skutečný odchod'
                 WHEN 'BREAKS_EXCEED_OVERTIME' THEN 'Denní sledované přestávky převyšují přesčas'
                 ELSE status END
      FROM overtime_net_hours
      UNION ALL
      SELECT 'position_transfers', 'mesic', if("month" = 'YEAR_TOTAL', 'CELKEM ZA ROK', "month")
      FROM position_transfers)
GROUP BY ALL
