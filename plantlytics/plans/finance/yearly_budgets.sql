-- uses: managed_centers, budget_accounts
SELECT center_id, account_id, typed::DECIMAL(36, 10) AS budget
FROM (SELECT account_id, key, trim(free_attributes ->> ('$."' || key || '"'), ' ') AS typed
      FROM (SELECT *, unnest(json_keys(free_attributes)) AS key FROM budget_accounts))
JOIN managed_centers ON key = 'rozpocet_2026_' || trim(code, ' ')
WHERE regexp_full_match(typed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
