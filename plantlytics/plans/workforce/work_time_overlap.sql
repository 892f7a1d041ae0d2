-- uses: counted_work
WITH pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY person_id, work_date ORDER BY cut) - cut AS length
    FROM (SELECT DISTINCT person_id, work_date, unnest([begins, ends]) AS cut FROM counted_work)
), covered AS (
    SELECT person_id, work_date, sum(length) AS length
    FROM pieces
    WHERE EXISTS (FROM counted_work record
                  WHERE record.person_id = pieces.person_id AND record.work_date = pieces.work_date
                    AND begins <= cut AND cut < ends)
    GROUP BY ALL
)
SELECT person_id, work_date, count(*) AS record_count,
       ((sum(booked) // 6000)::BIGINT * 0.0001)::DECIMAL(38, 4) AS booked_minutes,
       (round(least(sum(booked), max(ends) - min(begins)) / 6000)::BIGINT * 0.0001)::DECIMAL(38, 4)
           AS credited_minutes,
       (round(coalesce(max(length), 0) / 6000)::BIGINT * 0.0001)::DECIMAL(38, 4) AS covered_minutes
FROM counted_work LEFT JOIN covered USING (person_id, work_date)
GROUP BY ALL
