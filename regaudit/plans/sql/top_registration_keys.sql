WITH c AS (
  SELECT first_name, last_name, email, label, count(*) AS rows FROM registrations GROUP BY ALL),
r AS (
  SELECT row_number() OVER (ORDER BY rows DESC, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
                                     email ASC NULLS FIRST, label ASC NULLS FIRST) AS rank, *
  FROM c)
SELECT rank, first_name, last_name, email, label, rows, rows / (SELECT count(*) FROM registrations) AS share
FROM r WHERE rank <= 20
