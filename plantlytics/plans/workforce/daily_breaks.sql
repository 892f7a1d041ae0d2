-- uses: break_pairs
SELECT punch.person_id, "time"::DATE AS work_date, count(punch_id) AS break_count,
       (coalesce(sum(epoch_us(returned_at) - epoch_us(left_at)), 0) // 60000000)::BIGINT
           AS break_minutes,
       count(*) FILTER (type = 'LEAVE') > break_count AS missing_return
FROM attendance_records punch
LEFT JOIN break_pairs ON punch_id = id AND returned_at <= TIMESTAMP '2026-12-15 12:00'
WHERE is_break AND punch.person_id IS NOT NULL AND "time" <= TIMESTAMP '2026-12-15 12:00'
GROUP BY 1, 2
