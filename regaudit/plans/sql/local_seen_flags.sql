WITH {{_pending}}, {{_flags}}
SELECT source_file, line_no, email_local, local_seen AS seen FROM sus
