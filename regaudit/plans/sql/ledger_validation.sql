WITH p AS (
  SELECT row_id, list_filter([
      CASE WHEN number <= 0 THEN 'NUMBER_NOT_POSITIVE' END,
      CASE WHEN number IS NOT NULL AND count(*) OVER (PARTITION BY number) > 1 THEN 'NUMBER_REPEATED' END,
      CASE WHEN batch_token <> '' AND number IS NOT NULL THEN 'NEW_NUMBERED' END,
      CASE WHEN count(*) OVER (PARTITION BY first_name, last_name, email, label) > 1 THEN 'KEY_REPEATED' END,
      CASE WHEN email_local <> coalesce(nullif(regexp_extract(email, '(?s)^(.+?)@', 1), ''), '') THEN 'LOCAL_STALE' END,
      CASE WHEN followup_due <> '' AND NOT coalesce(regexp_matches(followup_due, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z')
                AND try_strptime(followup_due, '%Y-%m-%d') IS NOT NULL, false) THEN 'DUE_UNPARSEABLE' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM ledger)
SELECT row_id, problems FROM p WHERE len(problems) > 0
