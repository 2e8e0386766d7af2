-- Assessments of students whose terms ended in the reporting window.
SELECT DISTINCT
  a.student_pidm, a.program_code, g.program_version, s.term_code, s.term_sequence,
  a.course_number, a.course_version, v.assessment_code, v.assessment_type,
  v.assessment_sub_type, s.college_code, s.level_code, a.term_start_date, a.term_end_date
FROM assessment_result a
JOIN course_version v
  ON v.course_number = a.course_number AND v.course_version = a.course_version
JOIN student_month s
  ON s.student_pidm = a.student_pidm AND s.program_code = a.program_code AND s.term_code = a.term_code
JOIN program_guide g
  ON g.program_code = a.program_code AND g.term_code_ctlg = s.term_code_ctlg
WHERE a.course_assign = 1
  AND CAST(a.term_end_date AS TIMESTAMP) BETWEEN TIMESTAMP '${since}' AND TIMESTAMP '${as_of}'
  AND s.term_otp IS NOT NULL
