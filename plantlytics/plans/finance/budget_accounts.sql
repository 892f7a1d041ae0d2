SELECT id AS account_id, code AS account_number, name ->> '$."2"' AS account_name,
       if(code[1] <> '5', 'SUBSIDIES', if(code[2] = '2', 'WAGES', 'OTHER')) AS category,
       free_attributes
FROM code_lists
WHERE kind = 'ACCOUNT' AND (code[1] = '5' OR code IN ('648200', '346100'))
