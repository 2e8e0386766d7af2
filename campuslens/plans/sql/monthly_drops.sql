-- Drops, returns and drop denominator per month, college, level, program and version.
WITH cat AS (SELECT DISTINCT program_code, term_code_ctlg, program_version FROM program_guide),
t AS (
  SELECT DISTINCT s.month_end_date AS prev_month_end, s.college_code, s.level_code, s.program_code,
    c.program_version, s.student_pidm, s.return_from_drop, s.drops, s.student_month_retention_den
  FROM student_month s JOIN cat c ON c.program_code = s.program_code AND c.term_code_ctlg = s.term_code_ctlg
  WHERE CAST(s.month_end_date AS TIMESTAMP) BETWEEN TIMESTAMP '${since}' AND TIMESTAMP '${as_of}'
    AND (s.return_from_drop = 1 OR s.student_month_retention_den = 1)
)
SELECT prev_month_end, college_code, level_code, program_code, program_version,
  CAST(sum(return_from_drop) AS BIGINT) AS n_drop_returns, CAST(sum(drops) AS BIGINT) AS n_drops,
  CAST(sum(student_month_retention_den) AS BIGINT) AS n_drop_denom
FROM t GROUP BY prev_month_end, college_code, level_code, program_code, program_version
