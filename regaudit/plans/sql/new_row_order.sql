WITH {{_pending}}
SELECT source_file, line_no, first_name, last_name, email,
       row_number() OVER (ORDER BY last_name, first_name, email, source_file, line_no) AS position
FROM uk
