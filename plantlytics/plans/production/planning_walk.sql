WITH RECURSIVE walk(batch_id, supply_id, steps) AS (
    SELECT id, id, 0 FROM batches
    UNION
    SELECT batch_id, using_supply_id, steps + 1
    FROM walk JOIN supply_demand_matches ON used_supply_id = supply_id
    WHERE (steps > 0 OR is_batch) AND demand_id IS NULL AND using_supply_id <> batch_id
      AND steps < 30
)
SELECT batch_id, supply_id, demand_id, min(steps) AS depth
FROM walk JOIN supply_demand_matches ON used_supply_id = supply_id
WHERE (steps > 0 OR is_batch) AND demand_id IS NOT NULL
GROUP BY ALL
