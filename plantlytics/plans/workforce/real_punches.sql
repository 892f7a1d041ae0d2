-- uses: generated_punches
SELECT id, person_id, type, "time"
FROM attendance_records ANTI JOIN generated_punches ON punch_id = id
WHERE type IN ('ARRIVE', 'LEAVE') AND is_break IS NOT TRUE
  AND person_id IS NOT NULL AND "time" IS NOT NULL
