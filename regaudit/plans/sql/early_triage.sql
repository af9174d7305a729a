WITH {{_triage:ledger:early}}
SELECT row_id, label, actions, email_text, followup_due, '' AS batch_token,
       row_number() OVER (ORDER BY actions, row_id) AS position
FROM tri
