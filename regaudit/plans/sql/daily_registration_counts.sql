WITH t AS (
  SELECT regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(?s)^[^_]*_(.*)\.[^.]*$', 1) AS token, *
  FROM registrations),
p AS (SELECT token, label, first_name, last_name, email, count(*) AS n FROM t GROUP BY ALL)
SELECT token, label, sum(n)::BIGINT AS rows, count(*) AS people FROM p GROUP BY token, label
