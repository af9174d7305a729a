ed AS (
  SELECT DISTINCT * FROM review_edits),
pick AS (
  SELECT row_id,
    arg_max(remove, (edited_at, remove)) FILTER (WHERE remove IS NOT NULL) AS e_remove,
    arg_max(label, (edited_at, label)) FILTER (WHERE label IS NOT NULL) AS e_label,
    arg_max(grad_year, (edited_at, grad_year)) FILTER (WHERE grad_year IS NOT NULL) AS e_grad_year,
    arg_max(notes, (edited_at, notes)) FILTER (WHERE notes IS NOT NULL) AS e_notes,
    arg_max(in_backend, (edited_at, in_backend)) FILTER (WHERE in_backend IS NOT NULL) AS e_in_backend,
    arg_max(has_duplicate, (edited_at, has_duplicate)) FILTER (WHERE has_duplicate IS NOT NULL) AS e_has_duplicate,
    arg_max(has_licenses, (edited_at, has_licenses)) FILTER (WHERE has_licenses IS NOT NULL) AS e_has_licenses,
    arg_max(followup_due, (edited_at, followup_due)) FILTER (WHERE followup_due IS NOT NULL) AS e_followup_due
  FROM ed GROUP BY row_id),
rv AS (
  SELECT g.row_id, g.number, g.processed_on, g.batch_token, g.warnings, g.first_name, g.last_name,
         g.email, coalesce(p.e_label, g.label) AS label, g.email_local,
         coalesce(p.e_grad_year, g.grad_year) AS grad_year, coalesce(p.e_notes, g.notes) AS notes,
         coalesce(p.e_in_backend, g.in_backend) AS in_backend,
         coalesce(p.e_has_duplicate, g.has_duplicate) AS has_duplicate,
         coalesce(p.e_has_licenses, g.has_licenses) AS has_licenses,
         g.actions, g.email_text, coalesce(p.e_followup_due, g.followup_due) AS followup_due
  FROM ledger g LEFT JOIN pick p ON g.row_id = p.row_id
  WHERE NOT coalesce(p.e_remove, false))
