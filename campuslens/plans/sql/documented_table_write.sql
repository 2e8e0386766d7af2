-- Single distinct catalog comment per student_month column (matched in upper case).
WITH cols AS (
  SELECT column_name, row_number() OVER () AS pos FROM (DESCRIBE student_month)
),
one AS (
  SELECT column_name, min(NULLIF(comments, '')) AS comment FROM column_catalog
  WHERE NULLIF(comments, '') IS NOT NULL
  GROUP BY column_name HAVING count(DISTINCT NULLIF(comments, '')) = 1
)
SELECT cols.column_name, one.comment
FROM cols LEFT JOIN one ON one.column_name = upper(cols.column_name)
