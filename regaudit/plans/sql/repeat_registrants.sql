WITH r AS (
  SELECT source_file, line_no, label, coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
         coalesce(email, '') AS email FROM registrations),
g AS (
  SELECT first_name, last_name, email, count(DISTINCT source_file) AS files, count(*) AS rows,
         min(source_file) AS f, max(source_file) AS l,
         list_sort(coalesce(list(DISTINCT label) FILTER (WHERE label IS NOT NULL), [])) AS labels
  FROM r GROUP BY first_name, last_name, email)
SELECT first_name, last_name, email, files, rows,
       regexp_extract(regexp_extract(f, '([^/]*)$', 1), '(?s)^[^_]*_(.*)\.[^.]*$', 1) AS first_token,
       regexp_extract(regexp_extract(l, '([^/]*)$', 1), '(?s)^[^_]*_(.*)\.[^.]*$', 1) AS last_token, labels
FROM g WHERE files >= 2
