-- Student-level rows joined to every version cohort count of their cell.
WITH d AS @{daily_status_by_activity_day},
c AS (
  SELECT status, program_code, course_code, month_of_term, program_version, course_version,
    cv_launch, count(DISTINCT student_pidm) AS cnt
  FROM d GROUP BY status, program_code, course_code, month_of_term, program_version, course_version, cv_launch
),
f AS (
  SELECT DISTINCT course_number, course_title, college_code, dept_code, subject_code, course_level
  FROM course_version
)
SELECT d.*, CAST(coalesce(c.cnt, 0) AS BIGINT) AS n, f.course_title,
  CASE WHEN f.college_code = 'LA' THEN 'GE' ELSE f.college_code END AS pdev_team,
  f.dept_code, f.subject_code, h.area_of_study
FROM d
LEFT JOIN c ON c.status = d.status AND c.course_code = d.course_code
  AND c.month_of_term = d.month_of_term AND c.program_code = d.program_code
LEFT JOIN program_guide h ON h.program_code = d.program_code AND h.program_version = c.program_version
  AND h.course_number = d.course_code
JOIN f ON f.course_number = d.course_code
