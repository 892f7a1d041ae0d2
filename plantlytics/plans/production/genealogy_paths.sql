-- uses: batch_genealogy
WITH RECURSIVE routes(batch_id, reached_batch_id, depth, path, relations) AS (
    SELECT id, id, 0, [id], []::TEXT[] FROM batches
    UNION ALL
    SELECT known.batch_id, head, known.depth, min(path || [head]),
           arg_min(relations || [relation], path)
    FROM routes
    JOIN genealogy_links ON tail = routes.reached_batch_id
    JOIN batch_genealogy known ON known.batch_id = routes.batch_id
        AND known.reached_batch_id = head AND known.depth = routes.depth + 1
    GROUP BY 1, 2, 3
)
SELECT * FROM routes
WHERE depth > 0
  AND reached_batch_id IN (SELECT id FROM batches WHERE sales_order_item_id IS NOT NULL)
