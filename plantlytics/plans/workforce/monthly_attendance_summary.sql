-- uses: attendance_reconciliation
SELECT level, if(level = 'ALL', NULL, workplace) AS workplace,
       if(level = 'MONTH', date_trunc('month', work_date)::DATE, NULL) AS "month",
       count(*) AS person_days, count(DISTINCT person_id) AS people,
       count(*) FILTER (status = 'MISSING_ATTENDANCE') AS missing_days,
       sum(attendance_hours)::DECIMAL(28, 2) AS attendance_hours,
       sum(work_hours)::DECIMAL(28, 2) AS work_hours,
       sum(indirect_hours)::DECIMAL(28, 2) AS indirect_hours,
       sum(difference_hours)::DECIMAL(28, 2) AS difference_hours
FROM (SELECT *, unnest(['MONTH', 'WORKPLACE', 'ALL']) AS level FROM attendance_reconciliation)
GROUP BY 1, 2, 3
