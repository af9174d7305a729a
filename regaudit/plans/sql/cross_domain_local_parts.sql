WITH e AS (
  SELECT nullif(regexp_extract(email, '(?s)^(.+?)@', 1), '') AS email_local,
         regexp_extract(email, '(?s)^.+?@(.*)$', 1) AS domain FROM registrations)
SELECT email_local, list_sort(list(DISTINCT domain)) AS domains, count(*) AS rows
FROM e WHERE email_local IS NOT NULL GROUP BY email_local HAVING count(DISTINCT domain) >= 2
