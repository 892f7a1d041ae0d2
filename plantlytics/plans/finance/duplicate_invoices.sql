WITH invoices AS (
    SELECT id, coalesce('company ' || company_id, 'address ' || address_id) AS partner,
           lower(trim(received_document_number, ' ')) AS reference
    FROM accounting_documents
    WHERE NOT deleted AND partner IS NOT NULL AND reference <> ''
)
SELECT id AS document_id, min(id) OVER (PARTITION BY partner, reference) AS original_id, reference,
       (SELECT coalesce(sum(coalesce(debit_amount, 0) - coalesce(credit_amount, 0)), 0)
        FROM accounting_moves JOIN code_lists account ON account.id = account_id
        WHERE accounting_document_id = invoices.id AND NOT deleted
          AND kind = 'ACCOUNT' AND code[1] = '5') AS expense
FROM invoices
QUALIFY document_id <> original_id
