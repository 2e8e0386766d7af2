-- Daily status with per-day unit flags and per-roster-row pre-assessment and task flags.
WITH r AS @{active_roster},
a AS @{assessment_signal},
t AS @{task_signal},
daily AS (
  SELECT student_pidm, course_number, calendar_date, sum(n_complete) AS units
  FROM engagement GROUP BY student_pidm, course_number, calendar_date
),
rows_ AS (
  SELECT r.*,
    coalesce(d.unit_atmpt, 0) AS unit_atmpt,
    CASE WHEN r.assessment_sub_type LIKE 'Pre%' AND EXISTS (
           SELECT 1 FROM objective_attempt o
           WHERE o.student_pidm = r.student_pidm AND o.assessment_code = r.assessment_code
             AND o.assess_date BETWEEN r.term_start_date AND r.term_end_date) THEN 1 ELSE 0 END AS preasmt_atmpt,
    CASE WHEN r.assessment_type = 'Performance' AND t.task_atmpt = 1 THEN 1 ELSE 0 END AS task_atmpt,
    a.oa_atmpt, a.completed
  FROM r
  LEFT JOIN (
    SELECT DISTINCT r2.student_pidm, r2.course_number, r2.term_start_date, r2.term_end_date,
      CASE WHEN dd.units > 0 THEN 1 ELSE 0 END AS unit_atmpt
    FROM (SELECT DISTINCT student_pidm, course_number, term_start_date, term_end_date FROM r) r2
    JOIN daily dd ON dd.student_pidm = r2.student_pidm AND dd.course_number = r2.course_number
     AND dd.calendar_date BETWEEN r2.term_start_date AND r2.term_end_date
  ) d ON d.student_pidm = r.student_pidm AND d.course_number = r.course_number
     AND d.term_start_date = r.term_start_date AND d.term_end_date = r.term_end_date
  LEFT JOIN a ON a.student_pidm = r.student_pidm AND a.term_code = r.term_code AND a.course_number = r.course_number
  LEFT JOIN t ON t.student_pidm = r.student_pidm AND t.course_number = r.course_number
)
SELECT DISTINCT TIMESTAMP '${as_of}' AS date_run,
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
FROM rows_
