-- Engagement rows per course outside every term the student had that course in.
WITH terms AS (SELECT DISTINCT student_pidm, course_number, term_start_date, term_end_date FROM assessment_result)
SELECT e.course_number, count(*) AS n_rows,
  count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM terms t WHERE t.student_pidm = e.student_pidm AND t.course_number = e.course_number
      AND e.calendar_date BETWEEN t.term_start_date AND t.term_end_date)) AS n_outside
FROM engagement e GROUP BY e.course_number
