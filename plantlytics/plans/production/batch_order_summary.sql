-- uses: linked_orders, batch_serials
WITH orders AS (
    SELECT batch_id, list(sales_order_id ORDER BY sales_order_id) AS ids,
           list(nullif(trim(free_attributes ->> 'MACHINE_NO', ' '), '')) AS machines
    FROM linked_orders JOIN sales_orders ON id = sales_order_id
    GROUP BY ALL
), carried AS (
    SELECT batch_id, list(serial) AS serials
    FROM supply_closure JOIN batch_serials ON carried_by = supply_id
    GROUP BY ALL
)
SELECT batch_id, coalesce(len(ids), 0) AS order_count, array_to_string(ids, ', ') AS sales_orders,
       if(len(ids) = 1, 'https://erp.example/ui/sales-order/' || ids[1], NULL) AS sales_order_url,
       nullif(array_to_string(list_sort(list_distinct(list_concat(machines, serials))), ', '), '')
           AS serial_numbers
FROM (SELECT id AS batch_id FROM batches WHERE production_batch)
LEFT JOIN orders USING (batch_id)
LEFT JOIN carried USING (batch_id)
