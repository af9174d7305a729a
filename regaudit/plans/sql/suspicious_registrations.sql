WITH {{_pending}}, {{_flags}}
SELECT source_file, line_no, batch_token, first_name, last_name, email, label, email_local, warnings FROM sus
