WITH {{_pending}}, {{_loaded}},
people AS (
  SELECT first_name, last_name, email, coalesce(regexp_extract(email, '(?s)^(.+?)@', 1), '') AS loc,
         max((source_file, line_no, label)) AS last, count(DISTINCT source_file) AS files
  FROM ld GROUP BY ALL),
held AS (
  SELECT p.*, (p.email <> '' AND p.email IN (SELECT email FROM ledger))
           OR (p.first_name, p.last_name, p.loc) IN (SELECT (first_name, last_name, email_local) FROM ledger) AS known
  FROM people p),
per_file AS (
  SELECT last[1] AS source_file, count(*) AS file_people, count_if(NOT known) AS file_lost
  FROM held WHERE files = 1 GROUP BY 1)
SELECT first_name, last_name, email, last[1] AS source_file, last[2] AS line_no, last[3] AS label, files,
       coalesce(file_people, 0) AS file_people, coalesce(file_lost, 0) AS file_lost
FROM held LEFT JOIN per_file ON last[1] = per_file.source_file
WHERE NOT known
