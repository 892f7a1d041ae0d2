SELECT tail, head, arg_min(relation, precedence) AS relation
FROM (SELECT used.used_batch_id AS tail, id AS head, 'USED' AS relation, 1 AS precedence
      FROM (SELECT id, unnest(used_batches) AS used FROM batches) WHERE NOT used.deleted
      UNION ALL SELECT id, repairing_batch_id, 'REPAIRING', 2 FROM batches
      UNION ALL SELECT unnest(repair_batch_ids), id, 'REPAIR_EVIDENCE', 3 FROM batches
      UNION ALL SELECT id, root_batch_id, 'ROOT', 4 FROM batches)
WHERE tail IS NOT NULL AND head IS NOT NULL
GROUP BY ALL
