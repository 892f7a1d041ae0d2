-- uses: batch_genealogy, planning_walk, named_orders
SELECT batch_id, sales_order_id, if(by_item, if(depth = 0, 1, 2), 3) AS priority,
       named_by AS linked_batch_id, depth
FROM batch_genealogy JOIN named_orders ON named_by = reached_batch_id AND live
UNION ALL
SELECT batch_id, sales_order_id, 4, if(supply_id > 0, supply_id, NULL), min(depth)
FROM planning_walk JOIN order_items ON item_id = demand_id AND live
GROUP BY ALL
