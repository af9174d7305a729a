WITH {{_pending}}, {{_flags}},
wide AS (
  SELECT batch_token, count(*) AS batch_rows,
         count_if(alumni) AS ALUMNI_EMAIL, count_if(name_count > 1) AS NAME_REPEAT,
         count_if(name_ledger_rows > 0) AS NAME_SEEN, count_if(local_count > 1) AS LOCAL_REPEAT,
         count_if(local_seen) AS LOCAL_SEEN
  FROM sus GROUP BY batch_token),
lng AS (
  UNPIVOT wide ON ALUMNI_EMAIL, NAME_REPEAT, NAME_SEEN, LOCAL_REPEAT, LOCAL_SEEN INTO NAME code VALUE flagged_rows)
SELECT batch_token, code, flagged_rows, batch_rows FROM lng WHERE flagged_rows > 0
