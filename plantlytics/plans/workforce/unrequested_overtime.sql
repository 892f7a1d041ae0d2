-- uses: shift_sessions
SELECT punch_id, person_id, arrived_at, left_at, shift_seconds // 60 - 9 * 60 AS extra_minutes
FROM shift_sessions shift
ANTI JOIN (FROM overtime_requests WHERE planned_from < planned_to) request
    ON request.person_id = shift.person_id AND planned_from < left_at AND arrived_at < planned_to
WHERE left_at > arrived_at + INTERVAL 9 HOUR
