-- uses: bom_links
WITH RECURSIVE reach AS (
    FROM bom_links
    UNION
    SELECT reach.part, link.whole FROM reach JOIN bom_links link ON link.part = reach.whole
)
SELECT part AS goods_id, min(whole) AS loop_id, count(*) AS loop_size
FROM (SELECT part, whole FROM reach INTERSECT SELECT whole, part FROM reach)
GROUP BY ALL
