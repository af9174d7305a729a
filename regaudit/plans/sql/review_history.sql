WITH saved AS (
  UNPIVOT (SELECT row_id, edited_at, reviewer, CAST(remove AS VARCHAR) AS remove, label, grad_year, notes, in_backend,
                  has_duplicate, has_licenses, followup_due FROM review_edits)
  ON remove, label, grad_year, notes, in_backend, has_duplicate, has_licenses, followup_due INTO NAME "column" VALUE cell),
started AS (
  UNPIVOT (SELECT row_id, 'false' AS remove, label, grad_year, notes, in_backend, has_duplicate, has_licenses, followup_due FROM ledger)
  ON remove, label, grad_year, notes, in_backend, has_duplicate, has_licenses, followup_due INTO NAME "column" VALUE cell),
winning AS (
  SELECT row_id, "column", edited_at, max(cell) AS cell FROM saved GROUP BY ALL),
steps AS (
  SELECT w.row_id, w."column", edited_at, w.cell,
         coalesce(lag(w.cell) OVER (PARTITION BY w.row_id, w."column" ORDER BY edited_at), s.cell) AS old_value
  FROM winning w JOIN started s ON w.row_id = s.row_id AND w."column" = s."column")
SELECT row_id, "column", edited_at AS changed_at, old_value, cell AS new_value,
  coalesce((SELECT list_sort(list(DISTINCT reviewer) FILTER (WHERE reviewer IS NOT NULL)) FROM saved v
            WHERE v.row_id = c.row_id AND v."column" = c."column" AND v.edited_at = c.edited_at AND v.cell = c.cell), []) AS reviewers,
  lead(edited_at) OVER (PARTITION BY row_id, "column" ORDER BY edited_at) AS valid_until
FROM steps c WHERE cell <> old_value
