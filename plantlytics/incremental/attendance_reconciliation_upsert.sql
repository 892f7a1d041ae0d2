-- uses: attendance_reconciliation
WITH touches AS (
    SELECT person_id, "time"::DATE AS work_date, created_at FROM attendance_records
    UNION ALL
    SELECT person_id, started_at::DATE, created_at
    FROM work_records WHERE kind IN ('WORK', 'ACTIVITY') AND NOT deleted
)
SELECT reconciled.*, last_delivery
FROM attendance_reconciliation reconciled
JOIN (SELECT person_id, work_date,
             CASE WHEN max(created_at) >= '2026-12-01' THEN 3
                  WHEN max(created_at) >= '2026-07-01' THEN 2 ELSE 1 END AS last_delivery
      FROM touches GROUP BY ALL) touched
  ON touched.person_id = reconciled.person_id
 AND touched.work_date IS NOT DISTINCT FROM reconciled.work_date
