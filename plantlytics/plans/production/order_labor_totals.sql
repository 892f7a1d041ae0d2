-- uses: described_work, best_order, order_machines
SELECT sales_order_id, machine_type, serial_number, count(*) AS record_count,
       count(DISTINCT batch_id) AS batch_count,
       coalesce(sum(worker_minutes), 0) AS booked_minutes,
       coalesce(sum(record.standard_minutes), 0) AS standard_minutes,
       coalesce(sum(worker_minutes - record.standard_minutes), 0) AS variance_minutes,
       coalesce(sum(worker_minutes) FILTER (priority IN (5, 6)), 0) AS estimated_minutes
FROM described_work record
LEFT JOIN best_order USING (batch_id)
LEFT JOIN order_machines USING (sales_order_id)
WHERE is_production
GROUP BY ALL
