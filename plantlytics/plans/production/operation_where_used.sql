WITH RECURSIVE links AS (
    SELECT DISTINCT part, id AS whole
    FROM (SELECT workflow_id, unnest(operation.component_ids) AS part
          FROM (SELECT workflow_id, unnest(operations) AS operation FROM goods)
          WHERE operation.deleted IS NOT TRUE)
    JOIN goods USING (workflow_id)
), walk(goods_id, ancestor_id, steps) AS (
    SELECT id, id, 0 FROM goods
    UNION
    SELECT goods_id, whole, steps + 1 FROM walk JOIN links ON part = ancestor_id WHERE steps < 20
)
SELECT goods_id, ancestor_id, min(steps) AS depth FROM walk GROUP BY ALL
