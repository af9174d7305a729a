dl AS (
  SELECT source_file, loaded_run, header, delivered_at,
         regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(?s)^[^_]*_(.*)\.[^.]*$', 1) AS token
  FROM deliveries),
acc AS (
  SELECT source_file, token AS batch_token FROM dl
  WHERE loaded_run IS NULL AND token <> ''
    AND list_contains(header, 'FIRST NAME') AND list_contains(header, 'LAST NAME')
    AND list_contains(header, 'COMPANY EMAIL') AND list_contains(header, 'LABEL')),
pb AS (
  SELECT r.source_file, r.line_no, a.batch_token,
         coalesce(r.first_name, '') AS first_name, coalesce(r.last_name, '') AS last_name,
         coalesce(r.email, '') AS email, coalesce(r.label, '') AS label, r.company, r.registered_at
  FROM registrations r JOIN acc a ON r.source_file = a.source_file),
lt AS (
  SELECT * FROM pb
  QUALIFY row_number() OVER (PARTITION BY first_name, last_name, email, label
                             ORDER BY source_file DESC, line_no DESC) = 1),
uk AS (
  SELECT * FROM lt
  WHERE NOT EXISTS (SELECT 1 FROM ledger g
                    WHERE g.first_name = lt.first_name AND g.last_name = lt.last_name
                      AND g.email = lt.email AND g.label = lt.label))
