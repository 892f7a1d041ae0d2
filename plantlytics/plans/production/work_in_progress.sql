-- uses: best_order
WITH closes AS (
    SELECT make_date(2026, number, 1) AS "month", "month" + INTERVAL 1 MONTH AS closed_at
    FROM range(1, 13) AS months(number)
)
SELECT "month", sales_order_id, count(DISTINCT batch.id) AS open_batches,
       count(DISTINCT record.batch_id) AS started_batches,
       min(batch.created_at) AS oldest_created_at, max(started_at) AS last_work_at,
       coalesce(sum(worker_minutes), 0) AS booked_minutes,
       coalesce(sum(record.standard_minutes), 0) AS standard_minutes
FROM closes
JOIN batches batch
  ON batch.created_at < closed_at AND coalesce(batch.finished_at, 'infinity') >= closed_at
LEFT JOIN best_order ON best_order.batch_id = batch.id
LEFT JOIN (FROM work_records WHERE kind = 'WORK' AND NOT deleted) record
  ON record.batch_id = batch.id AND started_at < closed_at
WHERE production_batch
GROUP BY ALL
