-- uses: supply_closure, named_orders
SELECT DISTINCT batch_id, sales_order_id, link_source
FROM supply_closure
JOIN (SELECT used_supply_id AS supply_id, sales_order_id, 'PLANNED' AS link_source
      FROM supply_demand_matches JOIN order_items ON item_id = demand_id
      WHERE is_batch AND using_supply_id IS NULL
      UNION ALL
      SELECT named_by, sales_order_id, 'DIRECT' FROM named_orders) USING (supply_id)
QUALIFY rank() OVER (PARTITION BY batch_id ORDER BY link_source = 'DIRECT') = 1
