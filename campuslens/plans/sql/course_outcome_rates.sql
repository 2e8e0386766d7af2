-- Completion share per term and course over students of closed terms.
WITH s AS @{closed_term_status},
per_student AS (
  SELECT term_code, course_number, student_pidm,
    max(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS done,
    min(CASE WHEN status = 'dormant' THEN 1 ELSE 0 END) AS idle
  FROM s GROUP BY term_code, course_number, student_pidm
)
SELECT term_code, course_number, count(*) AS n_students,
  CAST(sum(done) AS BIGINT) AS n_completed, CAST(sum(idle) AS BIGINT) AS n_dormant,
  CAST(sum(done) AS DOUBLE) / count(*) AS completion_rate
FROM per_student GROUP BY term_code, course_number
