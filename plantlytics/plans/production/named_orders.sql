-- uses: order_items
-- The existing orders that a batch names, through its order item or as consumers.
SELECT id AS named_by, sales_order_id, true AS by_item, live
FROM batches JOIN order_items ON item_id = sales_order_item_id
UNION
SELECT named_by, sales_order_id, false, true
FROM (SELECT id AS named_by, unnest(consuming_sales_order_ids) AS sales_order_id FROM batches)
WHERE sales_order_id IN (SELECT id FROM sales_orders)
