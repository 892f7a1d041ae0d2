SELECT document_id,
       CASE WHEN id IS NULL THEN 'UNKNOWN_DOCUMENT'
            WHEN move_count > 0 AND deleted IS NOT FALSE THEN 'DELETED_DOCUMENT'
            WHEN move_count = 0 AND NOT deleted THEN 'NO_POSTINGS'
            WHEN debit <> credit THEN 'UNBALANCED' END AS problem,
       move_count, debit, credit
FROM (SELECT coalesce(id, accounting_document_id) AS document_id, id, document.deleted,
             count(accounting_document_id) AS move_count,
             sum(coalesce(debit_amount, 0)) AS debit, sum(coalesce(credit_amount, 0)) AS credit
      FROM accounting_documents document
      FULL JOIN (FROM accounting_moves WHERE NOT deleted) ON accounting_document_id = id
      GROUP BY ALL)
WHERE document_id IS NOT NULL AND problem IS NOT NULL
