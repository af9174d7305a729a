WITH t AS (
  SELECT source_file, line_no, registered_at,
         regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(?s)^[^_]*_(.*)\.[^.]*$', 1) AS token
  FROM registrations WHERE registered_at IS NOT NULL),
d AS (
  SELECT *, CASE WHEN regexp_matches(token, '^[0-9]{8}') THEN CAST(try_strptime(substr(token, 1, 8), '%Y%m%d') AS DATE) END AS token_date,
         CAST(registered_at AS DATE) AS registered_on FROM t)
SELECT source_file, line_no, registered_on, token_date, CAST(token_date - registered_on AS BIGINT) AS days_before
FROM d WHERE token_date IS NOT NULL AND token_date - registered_on > 1
