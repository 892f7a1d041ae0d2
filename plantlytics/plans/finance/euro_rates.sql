SELECT valid_from, coalesce(valid_to, 'infinity') AS valid_to,
       CASE WHEN imported_rate <> 0 THEN imported_rate
            WHEN fixed_rate <> 0 THEN fixed_rate END AS rate
FROM code_lists
WHERE kind = 'RATE' AND code = 'EUR'
