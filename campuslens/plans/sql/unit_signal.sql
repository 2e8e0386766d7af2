-- Unit flags per student and course: the sum over (roster row, engagement row)
-- pairs inside the roster term, plus 0 for roster rows without any pair.
WITH r AS @{active_roster},
pairs AS (
  SELECT r.student_pidm, r.course_number, e.n_complete
  FROM r JOIN engagement e
    ON e.student_pidm = r.student_pidm AND e.course_number = r.course_number
   AND e.calendar_date BETWEEN r.term_start_date AND r.term_end_date
),
summed AS (
  SELECT student_pidm, course_number, CASE WHEN sum(n_complete) > 0 THEN 1 ELSE 0 END AS unit_atmpt
  FROM pairs GROUP BY student_pidm, course_number
),
lonely AS (
  SELECT r.student_pidm, r.course_number, 0 AS unit_atmpt
  FROM r
  WHERE NOT EXISTS (
    SELECT 1 FROM engagement e
    WHERE e.student_pidm = r.student_pidm AND e.course_number = r.course_number
      AND e.calendar_date BETWEEN r.term_start_date AND r.term_end_date)
)
SELECT DISTINCT student_pidm, course_number, CAST(unit_atmpt AS INTEGER) AS unit_atmpt
FROM (SELECT * FROM summed UNION ALL SELECT * FROM lonely)
