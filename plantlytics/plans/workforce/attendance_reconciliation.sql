-- uses: imputed_departures, indirect_hours
WITH days AS (
    SELECT person_id, work_date, punched.arrived_at, first_work_at, last_entry_at, record_count,
           coalesce(punched.left_at, imputed.left_at) AS departure,
           coalesce(work_hours, 0) AS worked,
           if(indirect.indirect_hours <> worked, indirect.indirect_hours, 0) AS other,
           greatest(0, epoch_us(departure - INTERVAL 30 MINUTE)
                       - epoch_us(greatest(punched.arrived_at, work_date + TIME '06:00')))
               AS attended
    FROM daily_punch_bounds punched
    FULL JOIN net_work_hours USING (person_id, work_date)
    LEFT JOIN imputed_departures imputed USING (person_id, work_date)
    LEFT JOIN indirect_hours indirect USING (person_id, work_date)
    UNION ALL BY NAME
    SELECT person_id, max(created_at) AS last_entry_at, count(id) AS record_count,
           0 AS worked, 0 AS other, 0 AS attended
    FROM (SELECT person_id, id, created_at
          FROM work_records WHERE kind = 'WORK' AND NOT deleted AND started_at IS NULL
          UNION ALL SELECT person_id, NULL, NULL FROM attendance_records WHERE "time" IS NULL)
    GROUP BY person_id
), workplaces AS (
    SELECT id AS cost_center_id,
           regexp_replace(coalesce(name ->> '$."2"', name ->> '$."1"', name ->> 'cs', name),
                          '^[0-9]+\s+', '') AS workplace
    FROM code_lists WHERE kind = 'COST_CENTER'
)
SELECT person_id, work_date, lastname || ' ' || firstname AS employee, workplace,
       if(arrived_at IS NULL AND greatest(worked, other) > 0, 'MISSING_ATTENDANCE', 'OK') AS status,
       arrived_at, departure AS left_at, first_work_at, last_entry_at,
       coalesce(record_count, 0) AS record_count,
       (round(attended / 36e6)::BIGINT * 0.01)::DECIMAL(18, 2) AS attendance_hours,
       worked AS work_hours, other AS indirect_hours,
       (round((((worked + other) * 100)::BIGINT * 36000000 - attended) / 36e6)::BIGINT
        * 0.01)::DECIMAL(18, 2) AS difference_hours
FROM days JOIN people ON id = person_id LEFT JOIN workplaces USING (cost_center_id)
WHERE employee IS NOT NULL
