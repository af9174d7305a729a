SELECT coalesce(max(number), 0) + 1 AS next_number, count(number) AS numbered_rows,
       count(*) - count(number) AS unnumbered_rows
FROM ledger
