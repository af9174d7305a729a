WITH {{_reviewed}}, {{_triage:rv}},
did AS (
  SELECT tri.*, fired1 OR fired4 OR fired5 AS drafted,
    list_filter([CASE WHEN fired1 THEN 'SEND_FOLLOWUP' END,
                 CASE new_label WHEN 'Alumni' THEN 'CHANGE_TO_ALUMNI' WHEN 'Staff' THEN 'CHANGE_TO_STAFF'
                                WHEN 'Faculty/PhD' THEN 'CHANGE_TO_FACULTY' WHEN 'Student' THEN 'CHANGE_TO_STUDENT' END,
                 CASE WHEN fired3 THEN 'UNASSIGN_LICENSES' END, CASE WHEN fired4 THEN 'CREATE_ACCOUNT' END,
                 CASE WHEN fired5 THEN 'PICK_ACCOUNT' END, CASE WHEN fired6 THEN 'ASSIGN_LICENSES' END,
                 CASE WHEN fired7 THEN 'ASSIGN_IF_KEPT' END], lambda x: x IS NOT NULL) AS codes
  FROM tri),
people AS (
  SELECT first_name, last_name, email, list_sort(list(row_id)) AS row_ids, list_sort(list(DISTINCT label)) AS labels,
    flatten(list(codes)) AS found, coalesce(list_sort(list(DISTINCT email_text) FILTER (WHERE drafted)), []) AS messages
  FROM did WHERE len(codes) > 0 GROUP BY ALL)
SELECT first_name, last_name, email, row_ids, labels,
  list_filter(['SEND_FOLLOWUP', 'CHANGE_TO_ALUMNI', 'CHANGE_TO_STAFF', 'CHANGE_TO_FACULTY', 'CHANGE_TO_STUDENT',
               'UNASSIGN_LICENSES', 'CREATE_ACCOUNT', 'PICK_ACCOUNT', 'ASSIGN_LICENSES', 'ASSIGN_IF_KEPT'],
              lambda c: list_contains(found, c)) AS actions,
  messages,
  len(labels) > 1 OR (list_contains(found, 'PICK_ACCOUNT')
                      AND (list_contains(found, 'CREATE_ACCOUNT') OR list_contains(found, 'ASSIGN_LICENSES'))) AS contradictory
FROM people
