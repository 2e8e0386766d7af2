-- Students and courses with a returned performance task submitted inside the term.
WITH r AS @{active_roster}
SELECT DISTINCT r.student_pidm, r.course_number, CAST(1 AS INTEGER) AS task_atmpt
FROM r
JOIN task_submission t
  ON t.student_pidm = r.student_pidm AND t.assessment_code = r.assessment_code
 AND t.task_returned_counter = 1
 AND t.task_submit_date BETWEEN CAST(r.term_start_date AS TIMESTAMP) AND CAST(r.term_end_date AS TIMESTAMP)
WHERE r.assessment_type = 'Performance'
