-- uses: bom_where_used
SELECT goods_id, id AS sales_order_id, min(depth) AS depth
FROM bom_where_used
JOIN (SELECT id AS ancestor_id, unnest(free_attributes -> '$.PLAN[*]') AS element FROM goods)
    USING (ancestor_id)
JOIN sales_orders ON (free_attributes ->> 'PLAN_NO') = (element ->> '$')
WHERE json_type(element) = 'VARCHAR'
GROUP BY ALL
