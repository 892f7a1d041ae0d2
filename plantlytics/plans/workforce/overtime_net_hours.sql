-- uses: actual_overtime, daily_breaks, batch_order_summary
WITH timed AS (
    SELECT actual.*, missing_return IS TRUE AS unreturned, coalesce(break_minutes, 0) AS paused,
           (epoch_us(actual_to) - epoch_us(actual_from)) // 60000000 - paused AS net
    FROM actual_overtime actual
    LEFT JOIN daily_breaks breaks
        ON breaks.person_id = actual.person_id AND work_date = planned_from::DATE
)
SELECT request_id::TEXT AS request_id, ordered_by, firstname AS first_name, lastname AS last_name,
       timed.planned_from, timed.planned_to, actual_from, actual_to,
       if(unreturned OR timed.planned_from IS NULL, NULL, paused / 60)::DECIMAL(18, 2)
           AS break_hours,
       if(unreturned, NULL, if(net < 0, 0, net / 60))::DECIMAL(18, 2) AS net_hours,
       CASE WHEN unreturned THEN 'MISSING_BREAK_RETURN' WHEN net >= 0 THEN 'OK'
            WHEN net < 0 THEN 'BREAKS_EXCEED_OVERTIME' ELSE 'MISSING_DEPARTURE' END AS status,
       batch_number, batch_id, 'https://erp.example/ui/batch/' || batch_id AS batch_url,
       coalesce(serial_numbers, nullif(trim(free_attributes ->> 'machine_serial_number', ' '), ''))
           AS serial_numbers,
       summary.sales_orders, sales_order_url, reason
FROM timed
JOIN overtime_requests USING (request_id)
JOIN process_executions run ON run.id = request_id
LEFT JOIN people ON people.id = entity_id
LEFT JOIN batch_order_summary summary USING (batch_id)
