-- Same rows as the daily_course_summary report.
SELECT * FROM @{daily_course_summary}
