-- uses: real_punches
SELECT id AS punch_id, person_id, "time" AS arrived_at,
       CASE WHEN lead(type) OVER history = 'LEAVE'
                 AND lead("time") OVER history < "time" + INTERVAL 24 HOUR
            THEN lead("time") OVER history END AS left_at,
       (epoch_us(left_at) - epoch_us(arrived_at)) // 1000000 AS shift_seconds
FROM real_punches
WINDOW history AS (PARTITION BY person_id ORDER BY "time", id)
QUALIFY type = 'ARRIVE'
