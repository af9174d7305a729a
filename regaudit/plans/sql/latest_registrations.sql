WITH {{_pending}}
SELECT source_file, line_no, batch_token, first_name, last_name, email, label FROM lt
