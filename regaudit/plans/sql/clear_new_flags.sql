SELECT row_id, '' AS batch_token, warnings, batch_token <> '' AS was_new FROM ledger
