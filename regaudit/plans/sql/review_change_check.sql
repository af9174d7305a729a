WITH {{_reviewed}},
cmp AS (
  SELECT g.row_id, r.row_id IS NULL AS removed,
         r.row_id IS NOT NULL AND (g.label IS DISTINCT FROM r.label OR g.grad_year IS DISTINCT FROM r.grad_year
           OR g.notes IS DISTINCT FROM r.notes OR g.in_backend IS DISTINCT FROM r.in_backend
           OR g.has_duplicate IS DISTINCT FROM r.has_duplicate OR g.has_licenses IS DISTINCT FROM r.has_licenses
           OR g.followup_due IS DISTINCT FROM r.followup_due) AS edited
  FROM ledger g LEFT JOIN rv r ON g.row_id = r.row_id)
SELECT count_if(removed) + count_if(edited) > 0 AS changed, count_if(removed) AS removed_rows,
       count_if(edited) AS edited_rows
FROM cmp
