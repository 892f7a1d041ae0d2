SELECT id AS center_id, code,
       regexp_replace(name ->> '$."2"', '^[0-9]+\s*[-–—]?\s*', '') AS title
FROM code_lists
WHERE kind = 'COST_CENTER'
  AND (code IN ('510', '512', '515', '520', '530', '536', '540', '550', '553', '560', '570')
       OR regexp_matches(lower(name ->> '$."2"'),
                         'montáž|výroba|konstrukce|servis|obchod|ekonomika|provoz|vedení|it'))
