WITH final_punches AS (
    SELECT * FROM attendance_records
    WHERE type IN ('ARRIVE', 'LEAVE')
    QUALIFY id = max(id) OVER (PARTITION BY person_id, "time")
)
SELECT record.id AS record_id, record.person_id, started_at, punch.id AS punch_id,
       punch.time AS punch_time,
       CASE WHEN punch.id IS NULL THEN 'NO_PUNCH' WHEN type = 'ARRIVE' THEN 'CLOCKED_IN'
            WHEN is_break THEN 'ON_BREAK' ELSE 'CLOCKED_OUT' END AS presence
FROM work_records record
ASOF LEFT JOIN final_punches punch
    ON punch.person_id = record.person_id AND started_at >= punch.time
WHERE kind = 'WORK' AND NOT deleted AND record.person_id IS NOT NULL AND started_at IS NOT NULL
