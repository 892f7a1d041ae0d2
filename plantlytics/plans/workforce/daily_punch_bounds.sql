SELECT person_id, "time"::DATE AS work_date,
       min("time") FILTER (type = 'ARRIVE') AS arrived_at,
       max("time") FILTER (type = 'LEAVE') AS left_at,
       count(*) AS punch_count
FROM attendance_records
WHERE person_id IS NOT NULL AND "time" IS NOT NULL
GROUP BY ALL
