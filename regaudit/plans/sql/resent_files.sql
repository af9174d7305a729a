WITH c AS (
  SELECT DISTINCT source_file, coalesce(first_name, '') AS f, coalesce(last_name, '') AS l, coalesce(email, '') AS e,
         coalesce(label, '') AS b, coalesce(company, '') AS o, coalesce(CAST(registered_at AS VARCHAR), '') AS t
  FROM registrations),
n AS (SELECT source_file, count(*) AS size FROM c GROUP BY 1),
both_have AS (
  SELECT x.source_file, y.source_file AS earlier_file, count(*) AS shared
  FROM c x JOIN c y USING (f, l, e, b, o, t) WHERE x.source_file > y.source_file GROUP BY ALL)
SELECT p.source_file, earlier_file, shared, later.size AS contents, earlier.size AS earlier_contents
FROM both_have p JOIN n later ON later.source_file = p.source_file JOIN n earlier ON earlier.source_file = p.earlier_file
WHERE 10 * shared >= 9 * least(later.size, earlier.size)
