SELECT id AS punch_id, person_id, "time" AS left_at,
       if(lead(type) OVER same_day = 'ARRIVE', lead("time") OVER same_day, NULL) AS returned_at,
       (epoch_us(returned_at) - epoch_us(left_at)) // 1000000 AS break_seconds,
       returned_at IS NULL AS missing_return
FROM attendance_records
WHERE is_break AND person_id IS NOT NULL AND "time" IS NOT NULL
WINDOW same_day AS (PARTITION BY person_id, "time"::DATE ORDER BY "time", id)
QUALIFY type = 'LEAVE'
