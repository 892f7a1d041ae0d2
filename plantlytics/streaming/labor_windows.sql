SELECT stage_id, started_at::DATE - to_days(back) AS window_start,
       window_start + INTERVAL 30 DAY AS window_end, count(*) AS record_count,
       sum(worker_minutes) AS booked_minutes, sum(record.standard_minutes) AS standard_minutes,
       sum(worker_minutes - record.standard_minutes) AS variance_minutes
FROM (SELECT *, unnest(range(30)) AS back FROM work_records) record
WHERE kind = 'WORK' AND NOT deleted AND started_at IS NOT NULL
  AND worker_minutes - record.standard_minutes IS NOT NULL
GROUP BY 1, 2
