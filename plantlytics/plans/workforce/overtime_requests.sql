-- uses: planned_times
SELECT id AS request_id, entity_id AS person_id,
       (SELECT planned FROM planned_times WHERE id = run.id AND key = 'overtime_from')
           AS planned_from,
       (SELECT planned FROM planned_times WHERE id = run.id AND key = 'overtime_to')
           AS planned_to,
       free_attributes ->> 'overtime_ordered_by' AS ordered_by,
       free_attributes ->> 'batch_number' AS batch_number,
       if(len(batch_ids) = 1, batch_ids[1], NULL) AS batch_id,
       coalesce([text FOR text IN [label ->> '$."2"', label ->> 'cs'] IF text <> ''][1],
                free_attributes ->> 'overtime_reason') AS reason
FROM process_executions run
LEFT JOIN (SELECT number, list(id) AS batch_ids FROM batches WHERE production_batch GROUP BY ALL)
    ON number = trim(free_attributes ->> 'batch_number', ' ')
LEFT JOIN (SELECT code, first(name ORDER BY id) AS label
           FROM code_lists WHERE kind = 'OVERTIME_REASON' GROUP BY ALL)
    ON code = (free_attributes ->> 'overtime_reason')
WHERE process_definition_id = 190
