SELECT first_name, last_name, email, label, count(*) AS rows, list_sort(list(row_id)) AS row_ids,
       count(number) AS numbered
FROM ledger GROUP BY first_name, last_name, email, label HAVING count(*) >= 2
