SELECT DISTINCT line.part_goods_id AS part, id AS whole
FROM (SELECT id, unnest(bom) AS line FROM goods)
WHERE line.ignored IS NOT TRUE
