WITH records AS (
    SELECT id AS record_id, stage_id, worker_minutes - standard_minutes AS variance_minutes
    FROM work_records
    WHERE kind = 'WORK' AND NOT deleted AND variance_minutes IS NOT NULL
), quartiles AS (
    SELECT stage_id, sorted[(len(sorted) + 3) // 4] AS lower_quartile,
           sorted[(3 * len(sorted) + 3) // 4] AS upper_quartile
    FROM (SELECT stage_id, list_sort(list(variance_minutes)) AS sorted FROM records GROUP BY ALL)
)
SELECT *, if(variance_minutes > upper_quartile, 'OVER', 'UNDER') AS side
FROM records JOIN quartiles USING (stage_id)
WHERE variance_minutes NOT BETWEEN lower_quartile - 3 * (upper_quartile - lower_quartile)
                               AND upper_quartile + 3 * (upper_quartile - lower_quartile)
