-- uses: described_work, best_order, order_machines
SELECT id, last_name, first_name, workplace, sales_order_id, machine_type, serial_number,
       assignment_type, assignment_depth, linked_batch_id, assignment_days_difference,
       started_at AS start_time, finished_at AS end_time, real_batch_end_time,
       worker_minutes::DECIMAL(18, 1) AS duration, standard_minutes::DECIMAL(18, 1) AS norm_time,
       (worker_minutes - standard_minutes)::DECIMAL(18, 1) AS diff_time,
       quantity, batch_url, batch_label
FROM described_work
LEFT JOIN best_order USING (batch_id)
LEFT JOIN order_machines USING (sales_order_id)
WHERE is_production AND started_at <= TIMESTAMP '2026-12-15 12:00'
  AND started_at + INTERVAL 100 DAY > TIMESTAMP '2026-12-15 12:00'
