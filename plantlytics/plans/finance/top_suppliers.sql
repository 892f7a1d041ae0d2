-- uses: cost_center_expenses
SELECT cost_center, supplier,
       row_number() OVER (PARTITION BY cost_center ORDER BY amount DESC, supplier)::INT
           AS supplier_rank,
       posting_count, amount AS net_amount,
       amount / sum(amount) OVER (PARTITION BY cost_center) AS "share"
FROM (SELECT cost_center, supplier, count(*) AS posting_count, sum(net_amount) AS amount
      FROM cost_center_expenses GROUP BY ALL)
QUALIFY supplier_rank <= 10
