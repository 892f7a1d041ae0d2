-- uses: managed_centers, budget_accounts
-- The year's postings on budget lines, each with the reason why it is or is not an expense.
SELECT move.*, center.*, account_number, account_name, document, type.name ->> '$."2"' AS type_name,
       CASE WHEN category = 'SUBSIDIES' THEN 'SUBSIDY_ACCOUNT'
            WHEN account_number[:3] IN ('521', '524', '527', '551', '563') THEN 'EXCLUDED_ACCOUNT'
            WHEN coalesce(debit_amount, 0) <= 0 THEN 'NO_DEBIT'
            WHEN document.deleted IS NOT FALSE THEN 'NO_DOCUMENT'
            WHEN contains(lower(type_name), 'interní') IS NOT FALSE THEN 'INTERNAL_OR_UNTYPED'
            WHEN "time" > TIMESTAMP '2026-12-31' THEN 'AFTER_CUTOFF'
            ELSE 'LISTED' END AS reason
FROM accounting_moves move
JOIN managed_centers center ON center_id = cost_center_id
JOIN budget_accounts USING (account_id)
LEFT JOIN accounting_documents document ON document.id = accounting_document_id
LEFT JOIN code_lists type ON type.kind = 'DOCUMENT_TYPE' AND type.id = accounting_document_type_id
WHERE NOT move.deleted AND year("time") = 2026
