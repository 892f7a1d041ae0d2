SELECT person_id, work_date,
       (round(sum(epoch_us(finished_at) - epoch_us(greatest(started_at, day_start))) / 36e6)::BIGINT
        * 0.01)::DECIMAL(18, 2) AS indirect_hours
FROM (SELECT *, started_at::DATE AS work_date, work_date + TIME '06:00' AS day_start
      FROM work_records)
WHERE kind = 'ACTIVITY' AND NOT deleted AND person_id IS NOT NULL
  AND coalesce(batch_id, operation_id) IS NULL
  AND day_start < finished_at AND finished_at < started_at + INTERVAL 12 HOUR
GROUP BY ALL
