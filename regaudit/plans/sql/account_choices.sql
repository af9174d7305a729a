WITH {{_reviewed}}, {{_triage:rv}},
seen AS (
  SELECT DISTINCT first_name, last_name, email, nullif(regexp_extract(email, '(?s)^(.+?)@', 1), '') AS loc
  FROM (SELECT first_name, last_name, email FROM rv UNION ALL SELECT first_name, last_name, email FROM registrations)
  WHERE email <> ''),
asked AS (
  SELECT row_id, first_name, last_name, email, nullif(regexp_extract(email, '(?s)^(.+?)@', 1), '') AS loc
  FROM tri WHERE fired5),
links AS (
  SELECT a.row_id, s.email FROM asked a JOIN seen s ON a.first_name = s.first_name AND a.last_name = s.last_name
  WHERE a.first_name <> '' AND a.last_name <> '' AND s.email <> a.email
  UNION
  SELECT a.row_id, s.email FROM asked a JOIN seen s ON a.loc = s.loc WHERE s.email <> a.email)
SELECT a.row_id, a.first_name, a.last_name, a.email,
  coalesce((SELECT list(l.email ORDER BY l.email) FROM links l WHERE l.row_id = a.row_id), []) AS other_addresses
FROM asked a
