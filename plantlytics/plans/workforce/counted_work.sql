-- Each work record as the span of microseconds that it counts for.
SELECT person_id, started_at::DATE AS work_date, started_at, created_at,
       (coalesce(worker_minutes, 0) * 10000)::BIGINT * 6000 AS booked,
       epoch_us(if(hour(started_at) < 6, work_date + TIME '06:00', started_at)) AS begins,
       begins + booked AS ends
FROM work_records
WHERE kind = 'WORK' AND NOT deleted AND person_id IS NOT NULL AND started_at IS NOT NULL
