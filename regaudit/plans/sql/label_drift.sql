WITH r AS (
  SELECT coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
         coalesce(email, '') AS email, list_sort(list(DISTINCT label)) AS registered_labels
  FROM registrations WHERE label IS NOT NULL GROUP BY 1, 2, 3),
l AS (
  SELECT first_name, last_name, email, list_sort(list(DISTINCT label)) AS ledger_labels
  FROM ledger GROUP BY 1, 2, 3)
SELECT r.first_name, r.last_name, r.email, registered_labels, ledger_labels
FROM r JOIN l ON r.first_name = l.first_name AND r.last_name = l.last_name AND r.email = l.email
WHERE registered_labels <> ledger_labels
