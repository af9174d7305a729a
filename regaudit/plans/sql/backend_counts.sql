SELECT row_id, in_backend,
       CASE WHEN regexp_matches(in_backend, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z')
            THEN try_cast(in_backend AS DOUBLE) END AS count
FROM ledger
