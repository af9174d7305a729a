WITH {{_reviewed}},
d AS (
  SELECT row_id, followup_due, CASE WHEN regexp_matches(followup_due, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z')
                                    THEN CAST(try_strptime(followup_due, '%Y-%m-%d') AS DATE) END AS due_on
  FROM rv WHERE batch_token <> '' AND followup_due <> '')
SELECT row_id, followup_due, CASE WHEN due_on IS NULL THEN 'unreadable' ELSE 'future' END AS reason
FROM d WHERE due_on IS NULL OR due_on > DATE '2025-12-03'
