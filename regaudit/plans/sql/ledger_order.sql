SELECT row_id, number, row_number() OVER (ORDER BY number ASC NULLS LAST, row_id) AS position FROM ledger
