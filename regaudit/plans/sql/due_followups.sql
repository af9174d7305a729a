WITH {{_triage:ledger}}
SELECT row_id, due_on, actions, email_text, followup_due FROM r1b WHERE fired1
