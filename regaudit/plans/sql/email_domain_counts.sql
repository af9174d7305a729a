WITH e AS (
  SELECT email, CASE WHEN nullif(regexp_extract(email, '(?s)^(.+?)@', 1), '') IS NOT NULL
                     THEN regexp_extract(email, '(?s)^.+?@(.*)$', 1) END AS domain FROM registrations)
SELECT domain, count(*) AS rows, count(DISTINCT email) AS addresses FROM e GROUP BY domain
