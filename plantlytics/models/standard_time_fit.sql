WITH records AS (
    SELECT stage_id, quantity::DOUBLE AS x, worker_minutes::DOUBLE AS y
    FROM work_records
    WHERE kind = 'WORK' AND NOT deleted AND quantity > 0 AND worker_minutes > 0
), lines AS (
    SELECT stage_id, covar_pop(x, y) / var_pop(x) AS minutes_per_piece,
           avg(y) - minutes_per_piece * avg(x) AS setup_minutes
    FROM records
    GROUP BY stage_id
    HAVING count(DISTINCT x) >= 2
)
SELECT stage_id, count(*) AS record_count, setup_minutes, minutes_per_piece,
       sqrt(avg((y - setup_minutes - minutes_per_piece * x) ** 2)) AS rmse
FROM records JOIN lines USING (stage_id)
GROUP BY ALL
