WITH {{_triage:ledger}}
SELECT row_id, old_label, new_label,
       CASE new_label WHEN 'Alumni' THEN 'CHANGE_TO_ALUMNI' WHEN 'Staff' THEN 'CHANGE_TO_STAFF'
                      WHEN 'Faculty/PhD' THEN 'CHANGE_TO_FACULTY' ELSE 'CHANGE_TO_STUDENT' END AS action
FROM r2 WHERE new_label IS NOT NULL
