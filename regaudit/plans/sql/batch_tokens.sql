SELECT source_file, regexp_extract(source_file, '([^/]*)$', 1) AS base_name,
       regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(?s)^[^_]*_(.*)\.[^.]*$', 1) AS token,
       regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(?s)^[^_]*_(.*)\.[^.]*$', 1) <> '' AS valid
FROM deliveries
