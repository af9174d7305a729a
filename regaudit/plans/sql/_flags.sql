fl AS (
  SELECT c.*, nullif(regexp_extract(email, '(?s)^(.+?)@', 1), '') AS email_local FROM {{source}} c),
fx AS (
  SELECT fl.*,
    coalesce(regexp_matches(email, '^[A-Za-z]+\.[A-Za-z]+\.w[A-Za-z][0-9]{2}@[A-Za-z]*\.*campus\.example\z'), false) AS alumni,
    count(*) OVER (PARTITION BY first_name, last_name) AS name_count,
    (SELECT count(*) FROM ledger g WHERE g.first_name = fl.first_name AND g.last_name = fl.last_name) AS name_ledger_rows,
    count(*) OVER (PARTITION BY email_local) AS local_count,
    (email_local IS NOT NULL AND EXISTS (SELECT 1 FROM ledger g WHERE g.email_local = fl.email_local)) AS local_seen
  FROM fl),
sus AS (
  SELECT fx.*, concat(
    CASE WHEN alumni THEN 'ALUMNI_EMAIL;' ELSE '' END,
    CASE WHEN name_count > 1 THEN 'NAME_REPEAT(' || {{names}}batch_token || ');' ELSE '' END,
    CASE WHEN name_ledger_rows > 0 THEN 'NAME_SEEN(' || {{names}}batch_token || ');' ELSE '' END,
    CASE WHEN local_count > 1 THEN 'LOCAL_REPEAT(' || {{local}}batch_token || ');' ELSE '' END,
    CASE WHEN local_seen THEN 'LOCAL_SEEN(' || {{local}}batch_token || ');' ELSE '' END) AS warnings
  FROM fx)
