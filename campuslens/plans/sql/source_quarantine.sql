-- Rows and rows missing a matching value, per activity feed (empty text counts as missing).
SELECT 'engagement' AS table_name, count(*) AS n_rows,
  count(*) FILTER (WHERE student_pidm IS NULL OR NULLIF(course_number, '') IS NULL OR calendar_date IS NULL) AS n_quarantined
FROM engagement
UNION ALL
SELECT 'objective_attempt', count(*),
  count(*) FILTER (WHERE student_pidm IS NULL OR NULLIF(assessment_code, '') IS NULL OR assess_date IS NULL)
FROM objective_attempt
UNION ALL
SELECT 'task_submission', count(*),
  count(*) FILTER (WHERE student_pidm IS NULL OR NULLIF(assessment_code, '') IS NULL OR task_submit_date IS NULL)
FROM task_submission
