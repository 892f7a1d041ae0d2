SELECT batch_id, stage_id,
       if(count(DISTINCT kind) = 2, 'BOTH', min(kind) || '_ONLY') AS coverage,
       count(*) FILTER (kind = 'WORK') AS work_count,
       count(*) FILTER (kind = 'EVIDENCE') AS evidence_count,
       coalesce(sum(worker_minutes) FILTER (kind = 'WORK'), 0) AS booked_minutes,
       (round(coalesce(sum(epoch_us(finished_at) - epoch_us(started_at))
                       FILTER (kind = 'EVIDENCE'), 0)
              / 6e6)::BIGINT * 0.1)::DECIMAL(18, 1) AS elapsed_minutes,
       coalesce(sum(standard_minutes) FILTER (kind = 'WORK'), 0) AS work_standard,
       coalesce(sum(standard_minutes) FILTER (kind = 'EVIDENCE'), 0) AS evidence_standard
FROM work_records
WHERE kind IN ('WORK', 'EVIDENCE') AND NOT deleted
GROUP BY ALL
