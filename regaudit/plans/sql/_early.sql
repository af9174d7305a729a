tg AS (
  SELECT * REPLACE ((SELECT arg_min(batch_token, source_file) FROM acc) AS batch_token) FROM pb),
ex AS (
  SELECT min(struct_pack(s := source_file, l := line_no)).s AS source_file, min(struct_pack(s := source_file, l := line_no)).l AS line_no,
         batch_token, first_name, last_name, email, label, company, registered_at, count(*) AS copies
  FROM tg GROUP BY ALL),
ek AS (
  SELECT * FROM ex
  WHERE NOT EXISTS (SELECT 1 FROM ledger g
                    WHERE g.first_name = ex.first_name AND g.last_name = ex.last_name AND g.email = ex.email
                      AND g.label = ex.label AND g.batch_token = ex.batch_token))
