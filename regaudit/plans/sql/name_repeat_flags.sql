WITH {{_pending}}, {{_flags}}
SELECT source_file, line_no, first_name, last_name, name_count, name_count > 1 AS repeat FROM sus
