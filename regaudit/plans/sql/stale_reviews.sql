WITH s AS (
  SELECT DISTINCT row_id, run_on, coalesce(grad_year, '') AS a, coalesce(notes, '') AS b, coalesce(in_backend, '') AS c,
    coalesce(has_duplicate, '') AS d, coalesce(has_licenses, '') AS e
  FROM review_sheets),
r AS (
  SELECT *, max(run_on) OVER (PARTITION BY row_id) AS last_run FROM s),
l AS (
  SELECT * FROM r WHERE run_on = last_run),
changed AS (
  SELECT r.row_id, max(r.run_on) AS at FROM r JOIN l ON r.row_id = l.row_id
  WHERE (r.a, r.b, r.c, r.d, r.e) <> (l.a, l.b, l.c, l.d, l.e) GROUP BY r.row_id)
SELECT g.row_id, g.batch_token, count(*) AS unchanged_runs, min(r.run_on) AS unchanged_since,
  list_filter([CASE WHEN any_value(l.a) = '' THEN 'grad_year' END, CASE WHEN any_value(l.b) = '' THEN 'notes' END,
    CASE WHEN any_value(l.c) = '' THEN 'in_backend' END, CASE WHEN any_value(l.d) = '' THEN 'has_duplicate' END,
    CASE WHEN any_value(l.e) = '' THEN 'has_licenses' END], lambda x: x IS NOT NULL) AS missing
FROM ledger g JOIN r ON g.row_id = r.row_id JOIN l ON g.row_id = l.row_id LEFT JOIN changed c ON g.row_id = c.row_id
WHERE g.batch_token <> '' AND (c.at IS NULL OR r.run_on > c.at)
GROUP BY g.row_id, g.batch_token HAVING count(*) >= 2
