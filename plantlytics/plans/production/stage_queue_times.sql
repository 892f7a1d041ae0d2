WITH visits AS (
    SELECT batch_id, stage_id, min(started_at) AS first_start, max(finished_at) AS last_finish
    FROM work_records
    WHERE kind = 'WORK' AND NOT deleted
      AND batch_id IS NOT NULL AND stage_id IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT batch_id, stage_id, row_number() OVER route::INT AS step, first_start, last_finish,
           lag(stage_id) OVER route AS previous_stage_id,
           epoch_us(first_start) - epoch_us(lag(last_finish) OVER route) AS wait
    FROM visits
    WINDOW route AS (PARTITION BY batch_id ORDER BY first_start, stage_id)
)
SELECT * EXCLUDE (wait), if(wait < 0, 0, wait // 1000000) AS wait_seconds FROM steps
