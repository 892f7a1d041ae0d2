SELECT item.id AS item_id, id AS sales_order_id, item.deleted IS FALSE AS live
FROM (SELECT id, unnest(order_items) AS item FROM sales_orders)
