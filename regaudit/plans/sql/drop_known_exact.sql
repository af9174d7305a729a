WITH {{_pending}}, {{_early}}
SELECT source_file, line_no, first_name, last_name, email, label FROM ek
