-- Distinct students per course and status at each reporting moment.
SELECT date_run, course_code, status, count(DISTINCT student_pidm) AS n_students
FROM (
  SELECT * FROM @{daily_status:as_of=${moment1}}
  UNION ALL SELECT * FROM @{daily_status:as_of=${moment2}}
  UNION ALL SELECT * FROM @{daily_status:as_of=${moment3}}
)
GROUP BY date_run, course_code, status
