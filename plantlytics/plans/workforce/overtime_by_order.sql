-- uses: overtime_net_hours
SELECT sales_order_id, count(*) AS request_count, count(DISTINCT entity_id) AS person_count,
       sum(portion) AS allocated_hours
FROM (SELECT sales_order_id, entity_id, net_hours / count(*) OVER (PARTITION BY id) AS portion
      FROM overtime_net_hours
      JOIN process_executions ON id = request_id::BIGINT
      LEFT JOIN linked_orders USING (batch_id)
      WHERE net_hours IS NOT NULL)
GROUP BY ALL
