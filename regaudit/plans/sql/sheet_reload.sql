WITH s AS (
  SELECT DISTINCT * FROM review_sheets WHERE run_on = (SELECT max(run_on) FROM review_sheets)),
j AS (
  SELECT g.*, s.row_id IS NOT NULL AS listed, coalesce(s.remove, false) AS gone,
    CASE WHEN listed THEN coalesce(s.first_name, '') ELSE g.first_name END AS n1,
    CASE WHEN listed THEN coalesce(s.last_name, '') ELSE g.last_name END AS n2,
    CASE WHEN listed THEN coalesce(s.email, '') ELSE g.email END AS n3,
    CASE WHEN listed THEN coalesce(s.label, '') ELSE g.label END AS n4,
    CASE WHEN listed THEN coalesce(s.grad_year, '') ELSE g.grad_year END AS n5,
    CASE WHEN listed THEN coalesce(s.notes, '') ELSE g.notes END AS n6,
    CASE WHEN listed THEN coalesce(s.in_backend, '') ELSE g.in_backend END AS n7,
    CASE WHEN listed THEN coalesce(s.has_duplicate, '') ELSE g.has_duplicate END AS n8,
    CASE WHEN listed THEN coalesce(s.has_licenses, '') ELSE g.has_licenses END AS n9,
    CASE WHEN listed THEN coalesce(s.followup_due, '') ELSE g.followup_due END AS n10
  FROM ledger g LEFT JOIN s ON g.row_id = s.row_id)
SELECT row_id, number, processed_on, batch_token, warnings, n1 AS first_name, n2 AS last_name, n3 AS email, n4 AS label,
  email_local, n5 AS grad_year, n6 AS notes, n7 AS in_backend, n8 AS has_duplicate, n9 AS has_licenses, actions, email_text,
  n10 AS followup_due,
  list_filter([CASE WHEN n1 <> first_name THEN 'first_name' END, CASE WHEN n2 <> last_name THEN 'last_name' END,
    CASE WHEN n3 <> email THEN 'email' END, CASE WHEN n4 <> label THEN 'label' END,
    CASE WHEN n5 <> grad_year THEN 'grad_year' END, CASE WHEN n6 <> notes THEN 'notes' END,
    CASE WHEN n7 <> in_backend THEN 'in_backend' END, CASE WHEN n8 <> has_duplicate THEN 'has_duplicate' END,
    CASE WHEN n9 <> has_licenses THEN 'has_licenses' END, CASE WHEN n10 <> followup_due THEN 'followup_due' END],
    lambda x: x IS NOT NULL) AS changed
FROM j WHERE NOT gone
