-- Distinct returned submissions and the first return per student and assessment.
SELECT student_pidm, NULLIF(assessment_code, '') AS assessment_code,
  count(DISTINCT actionlogid) AS n_returned, min(task_submit_date) AS first_returned
FROM task_submission WHERE task_returned_counter = 1 GROUP BY ALL
