-- Same rows as the monthly_course_outcomes report.
SELECT * FROM @{monthly_course_outcomes}
