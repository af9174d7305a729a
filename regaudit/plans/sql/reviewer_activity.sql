WITH pr AS (
  SELECT reviewer, CAST(edited_at AS DATE) AS day, row_id, count(*) AS n, count_if(coalesce(remove, false)) AS rm,
         sum((remove IS NOT NULL)::INT + (label IS NOT NULL)::INT + (grad_year IS NOT NULL)::INT
             + (notes IS NOT NULL)::INT + (in_backend IS NOT NULL)::INT + (has_duplicate IS NOT NULL)::INT
             + (has_licenses IS NOT NULL)::INT + (followup_due IS NOT NULL)::INT) AS cells
  FROM review_edits GROUP BY ALL)
SELECT reviewer, day, sum(n)::BIGINT AS edits, count(*) AS rows_edited, sum(rm)::BIGINT AS removals,
       sum(cells)::BIGINT AS cells
FROM pr GROUP BY reviewer, day
