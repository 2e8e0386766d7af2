-- Active students in running terms with demographics, credits and term month.
WITH cat AS (SELECT DISTINCT program_code, term_code_ctlg, program_version FROM program_guide),
s AS (
  SELECT s.*, c.program_version,
    date_diff('second', CAST(s.term_start_date AS TIMESTAMP), TIMESTAMP '${as_of}') / 86400.0 AS e
  FROM student_month s
  JOIN cat c ON c.program_code = s.program_code AND c.term_code_ctlg = s.term_code_ctlg
  WHERE s.active = 1
    AND CAST(s.term_end_date AS TIMESTAMP) > TIMESTAMP '${as_of}'
    AND CAST(s.month_end_date AS TIMESTAMP) > TIMESTAMP '${as_of}'
)
SELECT DISTINCT
  CAST(last_day(CAST(TIMESTAMP '${as_of}' - INTERVAL 27 DAY AS DATE)) AS DATE) AS prev_month_end,
  college_code, level_code, program_code, program_version, term_code_ctlg, prog_cus_required,
  prog_cus_remaining, student_pidm, campus_description, student_resi_state,
  CASE WHEN NULLIF(marital_status, '') IS NULL THEN NULL
       WHEN marital_status IN ('Married', 'Single') THEN marital_status
       ELSE 'Other' END AS marital_status,
  gender, age, term_sequence,
  CAST(CASE WHEN e < 27 THEN 1
            WHEN e BETWEEN 27 AND 56 THEN 2
            WHEN e BETWEEN 57 AND 86 THEN 3
            WHEN e BETWEEN 87 AND 116 THEN 4
            WHEN e BETWEEN 117 AND 146 THEN 5
            WHEN e BETWEEN 147 AND 176 THEN 6 END AS INTEGER) AS term_month
FROM s
