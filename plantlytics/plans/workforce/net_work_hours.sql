-- uses: counted_work
SELECT person_id, work_date,
       (round(least(sum(booked), max(ends) - min(begins)) / 36e6)::BIGINT * 0.01)::DECIMAL(18, 2)
           AS work_hours,
       min(started_at) AS first_work_at, max(created_at) AS last_entry_at, count(*) AS record_count
FROM counted_work
GROUP BY ALL
