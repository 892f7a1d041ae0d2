-- uses: genealogy_links
WITH RECURSIVE walk(batch_id, reached_batch_id, steps) AS (
    SELECT id, id, 0 FROM batches
    UNION
    SELECT batch_id, head, steps + 1
    FROM walk JOIN genealogy_links ON tail = reached_batch_id WHERE steps < 20
)
SELECT batch_id, reached_batch_id, min(steps) AS depth FROM walk GROUP BY ALL
