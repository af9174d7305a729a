WITH c AS (
  SELECT *, CAST(len(list_filter(string_split(actions, ';'), lambda x: x = 'SEND_FOLLOWUP')) AS BIGINT) AS followups
  FROM ledger)
SELECT row_id, number, batch_token, email, followups, followup_due, email_text FROM c WHERE followups >= 2
