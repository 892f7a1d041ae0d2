-- uses: attendance_reconciliation
SELECT person_id, min(work_date) AS first_date, max(work_date) AS last_date, count(*) AS day_count,
       sum(work_hours)::DECIMAL(28, 2) AS work_hours
FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY work_date)
                - row_number() OVER (PARTITION BY person_id, status ORDER BY work_date) AS streak
      FROM attendance_reconciliation)
WHERE status = 'MISSING_ATTENDANCE'
GROUP BY person_id, streak
HAVING day_count >= 2
