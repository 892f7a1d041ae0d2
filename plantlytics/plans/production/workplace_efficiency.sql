-- uses: described_work
WITH weeks AS (
    SELECT workplace, date_trunc('week', started_at)::DATE AS week_start, count(*) AS record_count,
           sum(worker_minutes) AS booked_minutes, sum(standard_minutes) AS standard_minutes
    FROM described_work
    WHERE kind = 'WORK' AND worker_minutes > 0
      AND started_at IS NOT NULL AND standard_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT *, standard_minutes / booked_minutes AS efficiency,
       (SELECT sum(standard_minutes) / sum(booked_minutes) FROM weeks recent
        WHERE recent.workplace = weeks.workplace
          AND weeks.week_start - recent.week_start IN (0, 7, 14, 21)) AS efficiency_4_weeks
FROM weeks
