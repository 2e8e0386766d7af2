-- End-of-term outcomes per term, program version and course version with curriculum attributes.
WITH s AS @{closed_term_status},
m AS (
  SELECT term_code, program_code, program_version, course_number, course_version,
    count(DISTINCT student_pidm) AS m7_n,
    sum(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS m7_n_completers,
    sum(CASE WHEN status = 'attempted' THEN 1 ELSE 0 END) AS m7_n_attempters,
    sum(CASE WHEN status = 'engaged' THEN 1 ELSE 0 END) AS m7_n_engagers,
    sum(CASE WHEN status = 'dormant' THEN 1 ELSE 0 END) AS m7_n_nonstarters
  FROM s GROUP BY term_code, program_code, program_version, course_number, course_version
),
e AS (
  SELECT DISTINCT s.term_end_date AS month_end_date, s.term_code, s.college_code, s.level_code,
    s.program_code, s.program_version, s.course_number, s.course_version,
    m.m7_n, m.m7_n_completers, m.m7_n_attempters, m.m7_n_engagers, m.m7_n_nonstarters
  FROM s JOIN m
    ON s.term_code IS NOT DISTINCT FROM m.term_code AND s.program_code IS NOT DISTINCT FROM m.program_code
   AND s.program_version IS NOT DISTINCT FROM m.program_version
   AND s.course_number IS NOT DISTINCT FROM m.course_number
   AND s.course_version IS NOT DISTINCT FROM m.course_version
),
f AS (
  SELECT DISTINCT course_number, course_title, college_code, dept_code, subject_code, course_level
  FROM course_version
)
SELECT DISTINCT e.month_end_date, e.term_code, e.college_code, e.level_code, e.program_code,
  e.program_version, e.course_number, e.course_version,
  CAST(e.m7_n AS BIGINT) AS m7_n, CAST(e.m7_n_completers AS BIGINT) AS m7_n_completers,
  CAST(e.m7_n_attempters AS BIGINT) AS m7_n_attempters, CAST(e.m7_n_engagers AS BIGINT) AS m7_n_engagers,
  CAST(e.m7_n_nonstarters AS BIGINT) AS m7_n_nonstarters,
  CASE WHEN f.college_code = 'LA' THEN 'GE' ELSE f.college_code END AS pdev_team,
  f.dept_code, f.subject_code, f.course_title, f.course_level, h.competency_units,
  h.area_of_study, h.path_order, h.suggested_term
FROM e
JOIN program_guide h
  ON h.program_code = e.program_code AND h.program_version = e.program_version
 AND h.course_number = e.course_number
JOIN f ON f.course_number = e.course_number
