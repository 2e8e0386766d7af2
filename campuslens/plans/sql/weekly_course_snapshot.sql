-- Daily summary joined to the curriculum guide, as archived weekly.
WITH s AS @{daily_course_summary}
SELECT s.date_run, s.status, s.course_code, s.program_code, s.month_of_term, s.week_of_month,
  s.course_version, s.program_version, s.n, s.course_title, s.pdev_team, s.dept_code,
  s.subject_code, g.course_level, g.competency_units, s.area_of_study, g.path_order,
  g.suggested_term, s.cv_launch
FROM s
JOIN program_guide g
  ON g.program_code = s.program_code AND g.program_version = s.program_version
 AND g.course_number = s.course_code
