-- Units and distinct active and productive students per course and Monday week.
SELECT course_number, CAST(date_trunc('week', calendar_date) AS DATE) AS week_start,
  CAST(sum(n_complete) AS BIGINT) AS units_completed, count(DISTINCT student_pidm) AS n_students,
  count(DISTINCT student_pidm) FILTER (WHERE n_complete > 0) AS n_productive
FROM engagement WHERE calendar_date IS NOT NULL
GROUP BY course_number, CAST(date_trunc('week', calendar_date) AS DATE)
