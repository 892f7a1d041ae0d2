-- uses: shift_sessions
SELECT punch_id, person_id,
       lag(left_at IGNORE NULLS) OVER (PARTITION BY person_id ORDER BY arrived_at, punch_id)
           AS rest_from,
       arrived_at, (epoch_us(arrived_at) - epoch_us(rest_from)) // 60000000 AS rest_minutes
FROM shift_sessions
QUALIFY rest_minutes < 11 * 60
