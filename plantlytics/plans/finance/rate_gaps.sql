-- uses: euro_rates, converted_moves
WITH instants AS (
    SELECT unnest([valid_from, valid_to]) AS instant FROM euro_rates
    UNION SELECT TIMESTAMP '2026-01-01'
), rated AS (
    SELECT instant,
           (SELECT first(rate ORDER BY valid_from DESC, rate DESC NULLS LAST) FROM euro_rates
            WHERE instant >= valid_from AND instant < valid_to) AS rate
    FROM instants
    WHERE year(instant) = 2026
), gaps AS (
    SELECT min(instant) AS gap_from, gap_to
    FROM (SELECT instant,
                 (SELECT coalesce(min(later.instant), TIMESTAMP '2027-01-01') FROM rated later
                  WHERE later.instant > unrated.instant AND later.rate IS NOT NULL) AS gap_to
          FROM rated unrated WHERE rate IS NULL)
    GROUP BY gap_to
)
SELECT gap_from, gap_to, count(amount) AS move_count, coalesce(sum(amount), 0) AS amount
FROM gaps
LEFT JOIN converted_moves ON "time" >= gap_from AND "time" < gap_to AND amount <> 0
GROUP BY ALL
