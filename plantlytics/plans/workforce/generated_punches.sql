-- uses: overtime_requests
SELECT punch.id AS punch_id, person_id, punch.type, punch.time, min(request_id) AS request_id
FROM attendance_records punch
JOIN overtime_requests USING (person_id)
JOIN (SELECT id AS request_id, unnest(steps) AS step FROM process_executions) USING (request_id)
WHERE ip_address IS NULL AND is_break IS NOT TRUE AND updated_at <= created_at
  AND punch.time = CASE punch.type WHEN 'ARRIVE' THEN planned_from WHEN 'LEAVE' THEN planned_to END
  AND step.type IN ('FILL_TASK', 'AUTOMATIC_FILL_TASK')
  AND created_at BETWEEN coalesce(step.started_at, step.created_at) - INTERVAL 1 SECOND
                     AND coalesce(step.finished_at, step.updated_at) + INTERVAL 1 SECOND
GROUP BY ALL
