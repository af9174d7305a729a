WITH {{_pending}}, {{_loaded}}
SELECT g.row_id, s.source_file, s.line_no, s.token, s.company, s.registered_at
FROM ledger g LEFT JOIN ld s
  ON g.first_name = s.first_name AND g.last_name = s.last_name AND g.email = s.email AND s.delivered_on <= g.processed_on
QUALIFY row_number() OVER (PARTITION BY g.row_id
  ORDER BY s.delivered_on DESC, s.label = g.label DESC, s.source_file DESC, s.line_no DESC) = 1
