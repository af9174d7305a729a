WITH {{_reviewed}}, {{_triage:rv}},
codes AS (
  SELECT batch_token <> '' AS was_new,
    list_filter([CASE WHEN fired1 THEN 'SEND_FOLLOWUP' END,
                 CASE new_label WHEN 'Alumni' THEN 'CHANGE_TO_ALUMNI' WHEN 'Staff' THEN 'CHANGE_TO_STAFF'
                                WHEN 'Faculty/PhD' THEN 'CHANGE_TO_FACULTY' WHEN 'Student' THEN 'CHANGE_TO_STUDENT' END,
                 CASE WHEN fired3 THEN 'UNASSIGN_LICENSES' END, CASE WHEN fired4 THEN 'CREATE_ACCOUNT' END,
                 CASE WHEN fired5 THEN 'PICK_ACCOUNT' END, CASE WHEN fired6 THEN 'ASSIGN_LICENSES' END,
                 CASE WHEN fired7 THEN 'ASSIGN_IF_KEPT' END], lambda x: x IS NOT NULL) AS c
  FROM tri)
SELECT code, count(*) AS rows, count_if(was_new) AS new_rows
FROM (SELECT unnest(c) AS code, was_new FROM codes) GROUP BY code
