-- The work records that are not deleted, with the labels that the labor reports show.
SELECT record.*, firstname AS first_name, lastname AS last_name,
       batch.finished_at AS real_batch_end_time,
       coalesce(hall.name ->> '$."2"', hall.name ->> 'cz', stage.code, 'Other') AS workplace,
       'https://erp.example/ui/batch/' || coalesce(number, '') AS batch_url,
       format('{} {} {}', coalesce(number, ''), coalesce(goods.code, ''),
              coalesce(goods.name ->> '$."2"', goods.name ->> 'cz', goods.name ->> '$."1"',
                       goods.name, '')) AS batch_label,
       record.kind = 'WORK' AND person_id IS NOT NULL AND batch_id IS NOT NULL
           AND coalesce(delivery_bill_id, delivery_bill_package_id) IS NULL AS is_production
FROM work_records record
LEFT JOIN people ON people.id = person_id
LEFT JOIN batches batch ON batch.id = batch_id
LEFT JOIN goods ON goods.id = goods_id
LEFT JOIN code_lists stage ON stage.kind = 'STAGE' AND stage.id = stage_id
LEFT JOIN code_lists hall ON hall.kind = 'STAGE_GROUP' AND hall.id = stage.parent_id
WHERE NOT deleted
