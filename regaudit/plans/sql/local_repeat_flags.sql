WITH {{_pending}}, {{_flags}}
SELECT source_file, line_no, email_local, local_count, local_count > 1 AS repeat FROM sus
