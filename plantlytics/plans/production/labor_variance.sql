-- uses: described_work
WITH timed AS (
    SELECT *, epoch_us(coalesce(finished_at, '2026-12-15 12:00')) - epoch_us(started_at) AS spent,
           (SELECT coalesce(sum(standard_minutes), 0) FROM described_work peer
            WHERE peer.kind = 'EVIDENCE' AND record.quantity > 0
              AND peer.batch_id IS NOT DISTINCT FROM record.batch_id
              AND peer.stage_id IS NOT DISTINCT FROM record.stage_id) AS allowed
    FROM described_work record
    WHERE kind = 'EVIDENCE' AND started_at > '2026-11-15 12:00' AND started_at <= '2026-12-15 12:00'
)
SELECT id AS evidence_id, first_name, last_name, started_at AS start_time, finished_at AS end_time,
       real_batch_end_time, (round(spent / 6e6)::BIGINT * 0.1)::DECIMAL(18, 1) AS duration,
       allowed::DECIMAL(18, 1) AS norm_time, workplace, quantity, batch_label, batch_url,
       (round((spent - (allowed * 60000000)::BIGINT) / 6e6)::BIGINT * 0.1)::DECIMAL(18, 1)
           AS diff_time
FROM timed
