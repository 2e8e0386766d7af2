-- First unit, pre-assessment, assessment and returned task of each closed enrolment.
WITH r AS @{closed_term_roster},
e AS (SELECT DISTINCT student_pidm, program_code, term_code, course_number, term_start_date, term_end_date FROM r),
u AS (
  SELECT e.*, min(a.calendar_date) AS d FROM e JOIN engagement a USING (student_pidm, course_number)
  WHERE a.n_complete > 0 AND a.calendar_date BETWEEN e.term_start_date AND e.term_end_date GROUP BY ALL
),
o AS (
  SELECT r.student_pidm, r.program_code, r.term_code, r.course_number, r.term_start_date, r.term_end_date,
    min(a.assess_date) FILTER (coalesce(r.assessment_sub_type LIKE 'Pre%', false)) AS pre,
    min(a.assess_date) FILTER (NOT coalesce(r.assessment_sub_type LIKE 'Pre%', false)) AS oa
  FROM r JOIN objective_attempt a USING (student_pidm, assessment_code)
  WHERE a.assess_date BETWEEN r.term_start_date AND r.term_end_date GROUP BY ALL
),
t AS (
  SELECT r.student_pidm, r.program_code, r.term_code, r.course_number, r.term_start_date, r.term_end_date,
    CAST(min(a.task_submit_date) AS DATE) AS d
  FROM r JOIN task_submission a USING (student_pidm, assessment_code)
  WHERE r.assessment_type = 'Performance' AND a.task_returned_counter = 1
    AND a.task_submit_date BETWEEN r.term_start_date AND r.term_end_date GROUP BY ALL
)
SELECT e.*, u.d AS first_unit_date, o.pre AS first_preassessment_date, o.oa AS first_assessment_date,
  t.d AS first_task_date,
  CAST(least(u.d, o.pre, o.oa, t.d) - e.term_start_date AS INTEGER) AS days_to_first_activity
FROM e LEFT JOIN u USING (student_pidm, program_code, term_code, course_number, term_start_date, term_end_date)
  LEFT JOIN o USING (student_pidm, program_code, term_code, course_number, term_start_date, term_end_date)
  LEFT JOIN t USING (student_pidm, program_code, term_code, course_number, term_start_date, term_end_date)
