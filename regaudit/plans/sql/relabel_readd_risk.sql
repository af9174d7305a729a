WITH {{_pending}},
ll AS (SELECT first_name, last_name, email, list_sort(list(DISTINCT label)) AS ledger_labels FROM ledger GROUP BY ALL)
SELECT uk.source_file, uk.line_no, uk.first_name, uk.last_name, uk.email, uk.label, ll.ledger_labels
FROM uk JOIN ll ON uk.first_name = ll.first_name AND uk.last_name = ll.last_name AND uk.email = ll.email
