SELECT row_id, actions, row_number() OVER (ORDER BY actions, row_id) AS position FROM ledger
