ld AS (
  SELECT r.source_file, r.line_no, coalesce(r.first_name, '') AS first_name, coalesce(r.last_name, '') AS last_name,
         coalesce(r.email, '') AS email, coalesce(r.label, '') AS label, r.company, r.registered_at, d.token,
         CAST(d.delivered_at AS DATE) AS delivered_on
  FROM registrations r JOIN dl d ON r.source_file = d.source_file
  WHERE d.loaded_run IS NOT NULL AND d.token <> ''
    AND list_contains(header, 'FIRST NAME') AND list_contains(header, 'LAST NAME')
    AND list_contains(header, 'COMPANY EMAIL') AND list_contains(header, 'LABEL'))
