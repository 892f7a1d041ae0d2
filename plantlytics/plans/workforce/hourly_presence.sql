-- uses: shift_sessions
WITH hours AS (
    SELECT *, epoch_us(least(left_at, hour_start + INTERVAL 1 HOUR))
              - epoch_us(greatest(arrived_at, hour_start)) AS covered
    FROM (SELECT *, unnest(range(date_trunc('hour', arrived_at), left_at, INTERVAL 1 HOUR))
                        AS hour_start
          FROM shift_sessions WHERE left_at > arrived_at)
)
SELECT cost_center_id, hour_start, count(DISTINCT person_id) AS headcount,
       (sum(covered) // 1000000)::BIGINT AS present_seconds
FROM hours LEFT JOIN people ON id = person_id
GROUP BY ALL
