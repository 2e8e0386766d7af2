-- Enrolments of started terms whose every status row is dormant.
WITH s AS @{daily_status}
SELECT student_pidm, program_code, term_code, course_code, term_start_date, term_end_date
FROM s
WHERE CAST(term_start_date AS TIMESTAMP) <= TIMESTAMP '${as_of}'
GROUP BY student_pidm, program_code, term_code, course_code, term_start_date, term_end_date
HAVING bool_and(status = 'dormant')
