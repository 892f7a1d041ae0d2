WITH RECURSIVE fed(batch_id, supply_id) AS (
    SELECT id, id FROM batches WHERE production_batch
    UNION
    SELECT batch_id, using_supply_id
    FROM fed JOIN supply_demand_matches ON is_batch AND used_supply_id = supply_id
)
SELECT * FROM fed WHERE supply_id IS NOT NULL
