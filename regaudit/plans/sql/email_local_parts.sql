SELECT source_file, line_no, email, nullif(regexp_extract(email, '(?s)^(.+?)@', 1), '') AS email_local
FROM registrations
