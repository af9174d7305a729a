WITH n AS (SELECT DISTINCT number FROM ledger WHERE number IS NOT NULL),
p AS (SELECT number, lead(number) OVER (ORDER BY number) AS nxt FROM (SELECT 0 AS number UNION ALL SELECT number FROM n))
SELECT number + 1 AS first_missing, nxt - 1 AS last_missing, nxt - number - 1 AS missing
FROM p WHERE nxt IS NOT NULL AND nxt - number > 1
