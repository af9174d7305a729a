WITH {{_triage:ledger:early}}
SELECT row_id, label, actions, email_text, followup_due FROM tri WHERE fired4
