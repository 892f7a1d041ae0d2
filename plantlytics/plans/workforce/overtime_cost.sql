-- uses: overtime_net_hours
WITH priced AS (
    SELECT entity_id, planned_from::DATE AS worked_on, net_hours AS hours,
           (SELECT max(job.wage + coalesce(job.wage_variable_component1, 0)
                                + coalesce(job.wage_variable_component2, 0))
            FROM people, unnest(contracts) AS held(contract),
                 unnest(contract.job_positions) AS listed(job)
            WHERE people.id = entity_id AND NOT contract.deleted
              AND (contract.valid_from > worked_on OR contract.valid_to < worked_on) IS NOT TRUE
           ) AS pay
    FROM overtime_net_hours JOIN process_executions ON id = request_id::BIGINT
    WHERE net_hours IS NOT NULL
)
SELECT cost_center_id, date_trunc('month', worked_on)::DATE AS "month",
       sum(hours)::DECIMAL(18, 2) AS net_hours,
       coalesce(sum(hours) FILTER (pay IS NULL), 0)::DECIMAL(18, 2) AS unpriced_hours,
       (coalesce(sum(hours * pay), 0) * 1.25 / 174)::DECIMAL(38, 9)::DECIMAL(28, 2) AS cost
FROM priced LEFT JOIN people ON id = entity_id
GROUP BY ALL
