SELECT row_id,
       coalesce(number, (SELECT coalesce(max(number), 0) FROM ledger)
         + row_number() OVER (PARTITION BY number IS NULL
                              ORDER BY processed_on ASC NULLS LAST, actions, last_name, first_name, email, row_id)) AS number,
       number IS NULL AS assigned
FROM ledger
