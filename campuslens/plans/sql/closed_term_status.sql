-- Final status per enrolment of closed terms; assessment results of every category count.
WITH r AS @{closed_term_roster},
a AS @{assessment_signal_all},
pairs AS (
  SELECT r.student_pidm, r.course_number, e.n_complete
  FROM r JOIN engagement e
    ON e.student_pidm = r.student_pidm AND e.course_number = r.course_number
   AND e.calendar_date BETWEEN r.term_start_date AND r.term_end_date
),
u AS (
  SELECT DISTINCT student_pidm, course_number, unit_atmpt FROM (
    SELECT student_pidm, course_number, CASE WHEN sum(n_complete) > 0 THEN 1 ELSE 0 END AS unit_atmpt
    FROM pairs GROUP BY student_pidm, course_number
    UNION ALL
    SELECT r.student_pidm, r.course_number, 0 FROM r
    WHERE NOT EXISTS (SELECT 1 FROM engagement e
      WHERE e.student_pidm = r.student_pidm AND e.course_number = r.course_number
        AND e.calendar_date BETWEEN r.term_start_date AND r.term_end_date))
),
p AS (
  SELECT DISTINCT r.student_pidm, r.course_number,
    CASE WHEN EXISTS (SELECT 1 FROM objective_attempt o
      WHERE o.student_pidm = r.student_pidm AND o.assessment_code = r.assessment_code
        AND o.assess_date >= r.term_start_date) THEN 1 ELSE 0 END AS preasmt_atmpt
  FROM r WHERE r.assessment_sub_type LIKE 'Pre%'
),
t AS (
  SELECT DISTINCT r.student_pidm, r.course_number, 1 AS task_atmpt
  FROM r JOIN task_submission ts
    ON ts.student_pidm = r.student_pidm AND ts.assessment_code = r.assessment_code
   AND ts.task_returned_counter = 1
   AND ts.task_submit_date BETWEEN CAST(r.term_start_date AS TIMESTAMP) AND CAST(r.term_end_date AS TIMESTAMP)
  WHERE r.assessment_type = 'Performance'
),
e AS (
  SELECT DISTINCT student_pidm, program_code, program_version, term_code, term_sequence,
    course_number, course_version, college_code, level_code, term_start_date, term_end_date
  FROM r
),
j AS (
  SELECT e.*, coalesce(t.task_atmpt, 0) AS task_atmpt, coalesce(u.unit_atmpt, 0) AS unit_atmpt,
    coalesce(p.preasmt_atmpt, 0) AS preasmt_atmpt, a.oa_atmpt, a.completed
  FROM e
  LEFT JOIN a ON a.student_pidm = e.student_pidm AND a.term_code = e.term_code AND a.course_number = e.course_number
  LEFT JOIN u ON u.student_pidm = e.student_pidm AND u.course_number = e.course_number
  LEFT JOIN p ON p.student_pidm = e.student_pidm AND p.course_number = e.course_number
  LEFT JOIN t ON t.student_pidm = e.student_pidm AND t.course_number = e.course_number
)
SELECT DISTINCT student_pidm, program_code, program_version, term_code, term_sequence,
  course_number, course_version, college_code, level_code, term_start_date, term_end_date,
  CAST(task_atmpt AS INTEGER) AS task_atmpt, CAST(unit_atmpt AS INTEGER) AS unit_atmpt,
  CAST(preasmt_atmpt AS INTEGER) AS preasmt_atmpt, oa_atmpt, completed,
  CASE WHEN completed = 1 THEN 'completed'
       WHEN oa_atmpt = 1 OR task_atmpt = 1 THEN 'attempted'
       WHEN unit_atmpt = 1 OR preasmt_atmpt = 1 THEN 'engaged'
       ELSE 'dormant' END AS status
FROM j
