WITH {{_pending}}, {{_flags}}
SELECT (SELECT coalesce(max(row_id), 0) FROM ledger)
         + row_number() OVER (ORDER BY last_name, first_name, email, source_file, line_no) AS row_id,
       DATE '2025-12-03' AS processed_on, batch_token, warnings, first_name, last_name, email, label,
       coalesce(email_local, '') AS email_local, CAST(NULL AS BIGINT) AS number, company, registered_at
FROM sus
