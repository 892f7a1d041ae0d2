-- uses: daily_punch_bounds, net_work_hours
SELECT person_id, work_date, arrived_at,
       coalesce(last_entry_at, arrived_at + INTERVAL 8 HOUR) AS left_at,
       if(last_entry_at IS NULL, 'DEFAULT_SHIFT', 'WORK_ENTRY') AS departure_source
FROM daily_punch_bounds punched LEFT JOIN net_work_hours USING (person_id, work_date)
WHERE arrived_at IS NOT NULL AND punched.left_at IS NULL
