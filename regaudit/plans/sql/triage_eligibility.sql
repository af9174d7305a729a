WITH {{_triage:ledger}}
SELECT row_id, eligible FROM r2
