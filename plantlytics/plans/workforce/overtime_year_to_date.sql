-- uses: overtime_net_hours
SELECT *, sum(net_hours) OVER (PARTITION BY person_id, year("month") ORDER BY "month")
              ::DECIMAL(18, 2) AS year_to_date_hours
FROM (SELECT entity_id AS person_id, date_trunc('month', planned_from)::DATE AS "month",
             count(*) AS request_count, count(*) FILTER (status <> 'OK') AS flagged_count,
             coalesce(sum(net_hours), 0)::DECIMAL(18, 2) AS net_hours
      FROM overtime_net_hours JOIN process_executions ON id = request_id::BIGINT
      WHERE entity_id IS NOT NULL AND planned_from IS NOT NULL
      GROUP BY ALL)
