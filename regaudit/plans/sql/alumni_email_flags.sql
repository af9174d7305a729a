SELECT source_file, line_no, email,
       coalesce(regexp_matches(email, '^[A-Za-z]+\.[A-Za-z]+\.w[A-Za-z][0-9]{2}@[A-Za-z]*\.*campus\.example\z'), false) AS alumni
FROM registrations
