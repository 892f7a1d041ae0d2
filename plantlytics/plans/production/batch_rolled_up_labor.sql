-- uses: batch_genealogy
SELECT reached_batch_id AS batch_id,
       coalesce(sum(worker_minutes) FILTER (depth = 0), 0) AS own_minutes,
       count(DISTINCT reach.batch_id) AS source_count,
       coalesce(sum(worker_minutes), 0) AS total_minutes
FROM batch_genealogy reach
LEFT JOIN (FROM work_records WHERE kind = 'WORK' AND NOT deleted) USING (batch_id)
WHERE reached_batch_id IN (SELECT id FROM batches)
GROUP BY reached_batch_id
