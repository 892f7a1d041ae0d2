-- uses: planned_times
SELECT 'code_lists' AS source_table, id AS row_id, key AS attribute,
       free_attributes ->> ('$."' || key || '"') AS raw_value, 'NUMBER' AS expected
FROM (SELECT *, unnest(json_keys(free_attributes)) AS key FROM code_lists WHERE kind = 'ACCOUNT')
WHERE starts_with(key, 'rozpocet_')
  AND NOT regexp_full_match(raw_value, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)? *')
UNION ALL
SELECT 'process_executions', id, key, typed, 'TIMESTAMP'
FROM planned_times
WHERE trim(typed, ' ') <> '' AND planned IS NULL
UNION ALL
SELECT 'sales_orders', id, 'SN', free_attributes ->> 'SN' AS typed, 'INTEGER'
FROM sales_orders
WHERE typed <> '' AND try_cast(regexp_extract(typed, '^ *([+-]?\d+) *$', 1) AS BIGINT) IS NULL
