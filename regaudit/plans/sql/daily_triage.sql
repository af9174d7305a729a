WITH {{_reviewed}}, {{_triage:rv}},
top AS (SELECT coalesce(max(number), 0) AS m FROM tri)
SELECT row_id,
       coalesce(number, (SELECT m FROM top)
         + row_number() OVER (PARTITION BY number IS NULL
                              ORDER BY processed_on ASC NULLS LAST, actions, last_name, first_name, email, row_id)) AS number,
       processed_on, '' AS batch_token, warnings, first_name, last_name, email, label, email_local, grad_year,
       notes, in_backend, has_duplicate, has_licenses, actions, email_text, followup_due
FROM tri
