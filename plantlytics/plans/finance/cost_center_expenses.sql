-- uses: explained_postings
SELECT document.document_number, document.received_document_number AS payment_reference,
       type_name AS document_type,
       coalesce(document.address_name, document.company_name, 'Unknown supplier') AS supplier,
       code || '  ' || title AS cost_center, account_number, account_name,
       "time"::DATE AS posted_on, document.issue_date AS issued_on, document.due_date AS due_on,
       "text" ->> '$."2"' AS detail, debit_amount AS net_amount
FROM explained_postings
WHERE reason = 'LISTED'
