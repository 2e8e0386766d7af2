-- Status of each active enrolment with its signals.
WITH r AS @{active_roster},
a AS @{assessment_signal},
u AS @{unit_signal},
p AS @{preassessment_signal},
t AS @{task_signal},
e AS (
  SELECT DISTINCT student_pidm, program_code, program_version, term_code, term_sequence,
    course_number, course_version, cv_launch, college_code, level_code, term_start_date,
    term_end_date, month_of_term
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
SELECT DISTINCT
  TIMESTAMP '${as_of}' AS date_run,
  CAST(floor(day(TIMESTAMP '${as_of}') / 7) + 1 AS INTEGER) AS week_of_month,
  student_pidm, program_code, program_version, term_code, term_sequence,
  course_number AS course_code, course_version, cv_launch, college_code, level_code,
  term_start_date, term_end_date, month_of_term,
  CAST(task_atmpt AS INTEGER) AS task_atmpt, CAST(unit_atmpt AS INTEGER) AS unit_atmpt,
  CAST(preasmt_atmpt AS INTEGER) AS preasmt_atmpt, oa_atmpt, completed,
  CASE WHEN completed = 1 THEN 'completed'
       WHEN oa_atmpt = 1 OR task_atmpt = 1 THEN 'attempted'
       WHEN unit_atmpt = 1 OR preasmt_atmpt = 1 THEN 'engaged'
       ELSE 'dormant' END AS status
FROM j
