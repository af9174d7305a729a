WITH lng AS (
  UNPIVOT (SELECT row_id, edited_at, CAST(remove AS VARCHAR) AS remove, label, grad_year, notes, in_backend,
                  has_duplicate, has_licenses, followup_due FROM review_edits)
  ON remove, label, grad_year, notes, in_backend, has_duplicate, has_licenses, followup_due
  INTO NAME "column" VALUE val)
SELECT row_id, edited_at, "column", list_sort(list(DISTINCT val)) AS edit_values
FROM lng WHERE val IS NOT NULL
GROUP BY row_id, edited_at, "column"
HAVING count(DISTINCT val) >= 2
