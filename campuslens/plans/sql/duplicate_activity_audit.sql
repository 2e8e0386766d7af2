-- Exact repeated rows per growing table.
SELECT table_name, n_rows, n_distinct, n_rows - n_distinct AS n_repeated FROM (
  SELECT 'student_month' AS table_name, (SELECT count(*) FROM student_month) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM student_month)) AS n_distinct
  UNION ALL SELECT 'assessment_result' AS table_name, (SELECT count(*) FROM assessment_result) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM assessment_result)) AS n_distinct
  UNION ALL SELECT 'engagement' AS table_name, (SELECT count(*) FROM engagement) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM engagement)) AS n_distinct
  UNION ALL SELECT 'objective_attempt' AS table_name, (SELECT count(*) FROM objective_attempt) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM objective_attempt)) AS n_distinct
  UNION ALL SELECT 'task_submission' AS table_name, (SELECT count(*) FROM task_submission) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM task_submission)) AS n_distinct
  UNION ALL SELECT 'course_enrollment' AS table_name, (SELECT count(*) FROM course_enrollment) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM course_enrollment)) AS n_distinct
  UNION ALL SELECT 'feedback_ticket' AS table_name, (SELECT count(*) FROM feedback_ticket) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM feedback_ticket)) AS n_distinct
  UNION ALL SELECT 'project_issue' AS table_name, (SELECT count(*) FROM project_issue) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM project_issue)) AS n_distinct
)
