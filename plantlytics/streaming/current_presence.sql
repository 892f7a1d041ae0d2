SELECT person_id, cost_center_id, punch.id AS punch_id, "time" AS punch_time,
       if(type = 'ARRIVE', 'CLOCKED_IN', if(is_break, 'ON_BREAK', 'CLOCKED_OUT')) AS presence
FROM attendance_records punch JOIN people ON people.id = person_id
WHERE type IN ('ARRIVE', 'LEAVE') AND "time" <= TIMESTAMP '2026-12-15 12:00'
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY "time" DESC, punch.id DESC) = 1
