-- On-time progress numerator and denominator per month and program.
WITH cat AS (SELECT DISTINCT program_code, term_code_ctlg, program_version FROM program_guide),
t AS (
  SELECT DISTINCT s.month_end_date AS prev_month_end, s.college_code, s.level_code, s.program_code,
    c.program_version, s.student_pidm, s.term_otp
  FROM student_month s JOIN cat c ON c.program_code = s.program_code AND c.term_code_ctlg = s.term_code_ctlg
  WHERE CAST(s.month_end_date AS TIMESTAMP) BETWEEN TIMESTAMP '${since}' AND TIMESTAMP '${as_of}'
    AND s.term_otp IS NOT NULL
)
SELECT prev_month_end, college_code, level_code, program_code, program_version,
  count(*) AS n_otp_denom, CAST(sum(term_otp) AS BIGINT) AS n_otp
FROM t GROUP BY prev_month_end, college_code, level_code, program_code, program_version
