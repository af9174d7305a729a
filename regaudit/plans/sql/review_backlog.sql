WITH {{_reviewed}},
b AS (
  SELECT row_id, batch_token,
    list_filter([CASE WHEN grad_year = '' THEN 'grad_year' END, CASE WHEN in_backend = '' THEN 'in_backend' END,
                 CASE WHEN has_duplicate = '' THEN 'has_duplicate' END,
                 CASE WHEN has_licenses = '' THEN 'has_licenses' END], lambda x: x IS NOT NULL) AS missing,
    list_filter([CASE WHEN in_backend NOT IN ('', 'Yes', 'No') AND NOT regexp_matches(in_backend, '^[0-9]+\z') THEN 'in_backend' END,
                 CASE WHEN has_duplicate NOT IN ('', 'Yes', 'No') THEN 'has_duplicate' END,
                 CASE WHEN has_licenses NOT IN ('', 'Yes', 'No') THEN 'has_licenses' END], lambda x: x IS NOT NULL) AS nonstandard
  FROM rv WHERE batch_token <> '')
SELECT * FROM b WHERE len(missing) > 0 OR len(nonstandard) > 0
