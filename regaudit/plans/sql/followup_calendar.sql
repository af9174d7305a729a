WITH d AS (
  SELECT batch_token, CASE WHEN regexp_matches(followup_due, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z')
                           THEN CAST(try_strptime(followup_due, '%Y-%m-%d') AS DATE) END AS due_on
  FROM ledger)
SELECT due_on, count(*) AS rows, count_if(batch_token <> '') AS new_rows, due_on <= DATE '2025-12-03' AS overdue
FROM d WHERE due_on IS NOT NULL GROUP BY due_on
