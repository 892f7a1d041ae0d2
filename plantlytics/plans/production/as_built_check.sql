-- uses: bom_links
WITH finished AS (
    SELECT batch.id AS batch_id, goods_id, workflow_id, used_batches
    FROM batches batch JOIN goods ON goods.id = goods_id
    WHERE production_batch AND finished_at IS NOT NULL
), by_bom AS (
    SELECT batch_id, part AS part_goods_id, true AS listed
    FROM finished JOIN bom_links ON whole = goods_id
), by_operations AS (
    SELECT DISTINCT batch_id, part_goods_id, true AS listed
    FROM finished
    JOIN (SELECT workflow_id, unnest(operation.component_ids) AS part_goods_id
          FROM (SELECT workflow_id, unnest(operations) AS operation FROM goods)
          WHERE operation.deleted IS NOT TRUE) USING (workflow_id)
), consumed AS (
    SELECT batch_id, goods_id AS part_goods_id, count(DISTINCT id) AS batch_count
    FROM (SELECT batch_id, unnest(used_batches) AS used FROM finished)
    JOIN batches ON id = used.used_batch_id
    WHERE NOT used.deleted
    GROUP BY ALL
)
SELECT batch_id, part_goods_id, goods_id, by_bom.listed IS TRUE AS in_bom,
       by_operations.listed IS TRUE AS in_operations, coalesce(batch_count, 0) AS used_batch_count,
       CASE WHEN NOT (in_bom OR in_operations) THEN 'UNLISTED'
            WHEN batch_count IS NULL THEN 'NOT_RECORDED' ELSE 'OK' END AS status
FROM by_bom
FULL JOIN by_operations USING (batch_id, part_goods_id)
FULL JOIN consumed USING (batch_id, part_goods_id)
JOIN finished USING (batch_id)
WHERE part_goods_id IS NOT NULL
