-- Status movements per course between two reporting moments.
WITH a AS @{daily_status_one_per_enrolment:as_of=${earlier}},
b AS @{daily_status_one_per_enrolment:as_of=${as_of}}
SELECT a.course_code, a.status AS from_status, b.status AS to_status, count(*) AS n
FROM a JOIN b
  ON a.student_pidm = b.student_pidm AND a.program_code = b.program_code
 AND a.term_code = b.term_code AND a.course_code = b.course_code
 AND a.term_start_date = b.term_start_date
GROUP BY a.course_code, a.status, b.status
