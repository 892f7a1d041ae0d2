-- uses: bom_links
WITH RECURSIVE walk(goods_id, ancestor_id, steps) AS (
    SELECT id, id, 0 FROM goods
    UNION
    SELECT goods_id, whole, steps + 1
    FROM walk JOIN bom_links ON part = ancestor_id WHERE steps < 20
)
SELECT goods_id, ancestor_id, min(steps) AS depth FROM walk GROUP BY ALL
