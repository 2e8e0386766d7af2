-- Distinct students per course and month end.
SELECT NULLIF(c_id, '') AS c_id, month_end_date, count(DISTINCT s_id) AS students_enrolled
FROM course_enrollment GROUP BY NULLIF(c_id, ''), month_end_date
