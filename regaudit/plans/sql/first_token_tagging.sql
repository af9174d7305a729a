WITH {{_pending}}
SELECT source_file, line_no, (SELECT arg_min(batch_token, source_file) FROM acc) AS batch_token FROM pb
