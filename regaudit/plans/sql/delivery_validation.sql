WITH {{_pending}},
req AS (SELECT ['FIRST NAME', 'LAST NAME', 'COMPANY EMAIL', 'LABEL'] AS r),
chk AS (
  SELECT dl.source_file, dl.token, dl.loaded_run,
         list_filter(req.r, lambda h: NOT list_contains(dl.header, h)) AS missing,
         list_filter(dl.header, lambda h: NOT list_contains(req.r, h)) AS extra,
         list_filter(list_transform(req.r, lambda h: list_position(dl.header, h)), lambda p: p IS NOT NULL AND p > 0) AS pos
  FROM dl, req),
cnt AS (SELECT source_file, count(*) AS n FROM registrations GROUP BY source_file)
SELECT chk.source_file, token, missing, extra, pos <> list_sort(pos) AS reordered,
       coalesce(cnt.n, 0) AS data_rows,
       CASE WHEN len(missing) > 0 OR token = '' THEN 'rejected'
            WHEN loaded_run IS NOT NULL THEN 'loaded' ELSE 'pending' END AS status
FROM chk LEFT JOIN cnt ON chk.source_file = cnt.source_file
