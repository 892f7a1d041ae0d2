-- uses: converted_moves
SELECT cost_center_id, date_trunc('month', "time")::DATE AS "month",
       sum(amount)::DECIMAL(28, 2) AS spent,
       if(count(converted) = count(*), coalesce(sum(amount / rate), 0), NULL)
           ::DECIMAL(38, 8)::DECIMAL(28, 2) AS spent_converted,
       count(*) AS move_count, count(*) - count(converted) AS moves_without_rate
FROM converted_moves JOIN code_lists ON kind = 'ACCOUNT' AND id = account_id
WHERE code[1] = '5' AND "time" IS NOT NULL
GROUP BY ALL
