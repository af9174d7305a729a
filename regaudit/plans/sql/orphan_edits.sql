SELECT row_id, count(*) AS edits, min(edited_at) AS first_edited_at, max(edited_at) AS last_edited_at,
       list_sort(coalesce(list(DISTINCT reviewer) FILTER (WHERE reviewer IS NOT NULL), [])) AS reviewers
FROM review_edits e
WHERE NOT EXISTS (SELECT 1 FROM ledger g WHERE g.row_id = e.row_id)
GROUP BY row_id
