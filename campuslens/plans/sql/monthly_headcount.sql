-- Actives, new starts and graduates per month and program.
WITH cat AS (SELECT DISTINCT program_code, term_code_ctlg, program_version FROM program_guide),
t AS (
  SELECT DISTINCT s.month_end_date AS prev_month_end, s.college_code, s.level_code, s.program_code,
    c.program_version, s.student_pidm, s.active, s.new_start, s.grad
  FROM student_month s JOIN cat c ON c.program_code = s.program_code AND c.term_code_ctlg = s.term_code_ctlg
  WHERE CAST(s.month_end_date AS TIMESTAMP) BETWEEN TIMESTAMP '${since}' AND TIMESTAMP '${as_of}'
    AND (s.active = 1 OR s.new_start = 1 OR s.grad = 1)
)
SELECT prev_month_end, college_code, level_code, program_code, program_version,
  CAST(sum(active) AS BIGINT) AS n_actives, CAST(sum(new_start) AS BIGINT) AS n_newbies,
  CAST(sum(grad) AS BIGINT) AS n_grads
FROM t GROUP BY prev_month_end, college_code, level_code, program_code, program_version
