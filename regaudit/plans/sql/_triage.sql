r1 AS (
  SELECT g.*,
    CASE WHEN regexp_matches(followup_due, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z')
         THEN CAST(try_strptime(followup_due, '%Y-%m-%d') AS DATE) END AS due_on
  FROM {{ledger}} g),
r1b AS (
  SELECT * REPLACE (
      actions || CASE WHEN fired1 THEN 'SEND_FOLLOWUP;' ELSE '' END AS actions,
      CASE WHEN fired1 THEN 'FOLLOWUP' ELSE email_text END AS email_text,
      CASE WHEN fired1 THEN '' ELSE followup_due END AS followup_due)
  FROM (SELECT r1.*, coalesce(due_on <= DATE '2025-12-03', false) AS fired1 FROM r1)),
r2 AS (
  SELECT r1b.*, (batch_token <> '' AND followup_due = '') AS eligible,
    label AS old_label,
    CASE WHEN NOT (batch_token <> '' AND followup_due = '') THEN NULL
         WHEN grad_year = 'ALUM' AND label <> 'Alumni' THEN 'Alumni'
         WHEN grad_year = 'N/A' AND contains(notes, 'Staff') AND label <> 'Staff' THEN 'Staff'
         WHEN (regexp_matches(grad_year, '^-?[0-9]+\z') OR grad_year = 'N/A')
              AND (contains(notes, 'PhD') OR contains(notes, 'Faculty')) AND label <> 'Faculty/PhD' THEN 'Faculty/PhD'
         WHEN (regexp_matches(grad_year, '^-?[0-9]+\z') OR grad_year = 'Unknown')
              AND NOT contains(notes, 'PhD') AND label <> 'Student' THEN 'Student'
    END AS new_label
  FROM r1b),
r2b AS (
  SELECT * REPLACE (
      coalesce(new_label, label) AS label,
      actions || CASE new_label WHEN 'Alumni' THEN 'CHANGE_TO_ALUMNI;' WHEN 'Staff' THEN 'CHANGE_TO_STAFF;'
                                WHEN 'Faculty/PhD' THEN 'CHANGE_TO_FACULTY;' WHEN 'Student' THEN 'CHANGE_TO_STUDENT;'
                                ELSE '' END AS actions)
  FROM r2),
r3 AS (
  SELECT r2b.*,
    (eligible AND label = 'Alumni' AND has_licenses = 'Yes') AS fired3,
    (eligible AND label <> 'Alumni') AS active,
    CASE WHEN regexp_matches(in_backend, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z')
         THEN try_cast(in_backend AS DOUBLE) END AS cnt
  FROM r2b),
r4 AS (
  SELECT r3.*, (active AND {{r4}}) AS fired4 FROM r3),
r5 AS (
  SELECT r4.*, (active AND NOT fired4) AS is_open FROM r4),
r6 AS (
  SELECT r5.*, (is_open AND {{r5}}) AS fired5,
    (is_open AND {{r6}}) AS fired6,
    (is_open AND {{r7}}) AS fired7
  FROM r5),
tri AS (
  SELECT * REPLACE (
      actions || CASE WHEN fired3 THEN 'UNASSIGN_LICENSES;' ELSE '' END
              || CASE WHEN fired4 THEN 'CREATE_ACCOUNT;' ELSE '' END
              || CASE WHEN fired5 THEN 'PICK_ACCOUNT;' ELSE '' END
              || CASE WHEN fired6 THEN 'ASSIGN_LICENSES;' ELSE '' END
              || CASE WHEN fired7 THEN 'ASSIGN_IF_KEPT;' ELSE '' END AS actions,
      CASE WHEN fired5 THEN 'WHICH(' || email || ')' WHEN fired4 THEN 'READY' ELSE email_text END AS email_text,
      CASE WHEN fired5 THEN '2025-12-10' ELSE followup_due END AS followup_due)
  FROM r6)
