WITH {{_pending}}, {{_flags}}
SELECT source_file, line_no, first_name, last_name, name_ledger_rows > 0 AS seen, name_ledger_rows AS ledger_rows FROM sus
