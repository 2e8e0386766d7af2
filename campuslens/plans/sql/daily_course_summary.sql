-- Zero-filled distinct-student counts on the grid of observed statuses,
-- (program, course) pairs and months of term.
WITH s AS @{daily_status},
grid AS (
  SELECT st.status, pc.program_code, pc.course_code, mo.month_of_term
  FROM (SELECT DISTINCT status FROM s) st
  CROSS JOIN (SELECT DISTINCT program_code, course_code FROM s) pc
  CROSS JOIN (SELECT DISTINCT month_of_term FROM s) mo
),
cnt AS (
  SELECT status, program_code, course_code, month_of_term, program_version, course_version,
    cv_launch, count(DISTINCT student_pidm) AS n
  FROM s
  GROUP BY status, program_code, course_code, month_of_term, program_version, course_version, cv_launch
),
cells AS (
  SELECT g.status, g.program_code, g.course_code, g.month_of_term, c.program_version,
    c.course_version, c.cv_launch, coalesce(c.n, 0) AS n
  FROM grid g
  LEFT JOIN cnt c
    ON c.status = g.status AND c.program_code = g.program_code
   AND c.course_code = g.course_code AND c.month_of_term = g.month_of_term
),
attrs AS (
  SELECT DISTINCT course_number, course_title, college_code, dept_code, subject_code, course_level
  FROM course_version
)
SELECT
  TIMESTAMP '${as_of}' AS date_run,
  CAST(floor(day(TIMESTAMP '${as_of}') / 7) + 1 AS INTEGER) AS week_of_month,
  cells.status, cells.program_code, cells.course_code, cells.month_of_term,
  cells.program_version, cells.course_version, cells.cv_launch, CAST(cells.n AS BIGINT) AS n,
  attrs.course_title,
  CASE WHEN attrs.college_code = 'LA' THEN 'GE' ELSE attrs.college_code END AS pdev_team,
  attrs.dept_code, attrs.subject_code, g.area_of_study
FROM cells
LEFT JOIN program_guide g
  ON g.program_code = cells.program_code AND g.program_version = cells.program_version
 AND g.course_number = cells.course_code
JOIN attrs ON attrs.course_number = cells.course_code
