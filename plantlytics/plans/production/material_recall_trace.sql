-- uses: batch_genealogy, named_orders, batch_serials
SELECT batch_id, count(DISTINCT id) AS batch_count, max(depth) AS max_depth,
       count(DISTINCT serial) AS serial_count, count(DISTINCT sales_order_id) AS order_count
FROM batch_genealogy
JOIN batches ON id = reached_batch_id
LEFT JOIN batch_serials ON carried_by = id
LEFT JOIN named_orders ON named_by = id AND live
WHERE batch_id IN (SELECT id FROM batches WHERE NOT production_batch)
GROUP BY ALL
