SELECT id AS sales_order_id,
       [text FOR text IN [free_attributes ->> 'MACHINE_TYPE_TEXT',
                          free_attributes ->> 'JIRA_MACHINE_TYPE'] IF text <> ''][1]
           AS machine_type,
       [text FOR text IN [entry.serial_number,
                          free_attributes ->> 'MACHINE_NO'] IF text <> ''][1] AS serial_number
FROM sales_orders
LEFT JOIN (SELECT unnest(serial_numbers) AS entry FROM batches)
    ON entry.id = try_cast(regexp_extract(free_attributes ->> 'SN', '^ *([+-]?\d+) *$', 1)
                           AS BIGINT)
