-- Same rows as the daily_student_detail report.
SELECT * FROM @{daily_student_detail}
