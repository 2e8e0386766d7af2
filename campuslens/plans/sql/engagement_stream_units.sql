-- Rows and units per student, course and day over the whole feed.
SELECT student_pidm, NULLIF(course_number, '') AS course_number, calendar_date, count(*) AS n_rows,
  CAST(sum(n_complete) AS BIGINT) AS units
FROM engagement GROUP BY ALL
