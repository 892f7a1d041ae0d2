-- uses: genealogy_links
WITH RECURSIVE neighbours AS (
    SELECT unnest([tail, head]) AS this, unnest([head, tail]) AS other
    FROM genealogy_links
    WHERE tail IN (SELECT id FROM batches) AND head IN (SELECT id FROM batches)
), family(batch_id, family_id) USING KEY (batch_id) AS (
    SELECT id, id FROM batches
    UNION ALL
    SELECT other, min(changed.family_id)
    FROM family changed
    JOIN neighbours ON this = changed.batch_id
    JOIN recurring.family known ON known.batch_id = other AND changed.family_id < known.family_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM family
