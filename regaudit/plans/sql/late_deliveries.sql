WITH t AS (
  SELECT source_file, delivered_at, loaded_run,
         regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(?s)^[^_]*_(.*)\.[^.]*$', 1) AS token
  FROM deliveries),
d AS (
  SELECT *, CASE WHEN regexp_matches(token, '^[0-9]{8}') THEN CAST(try_strptime(substr(token, 1, 8), '%Y%m%d') AS DATE) END AS token_date,
         CAST(delivered_at AS DATE) AS delivered_on FROM t)
SELECT source_file, token_date, delivered_on, CAST(delivered_on - token_date AS BIGINT) AS days_late,
       loaded_run IS NOT NULL AS loaded
FROM d WHERE token_date IS NOT NULL AND delivered_on - token_date > 0
