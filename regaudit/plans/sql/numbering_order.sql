SELECT row_id,
       row_number() OVER (ORDER BY number ASC NULLS LAST, processed_on ASC NULLS LAST, actions, last_name,
                                   first_name, email, row_id) AS position
FROM ledger
