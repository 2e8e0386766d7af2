-- Term-to-term retention per start-term cohort and term.
WITH starts AS (
  SELECT student_pidm, program_code, term_code AS start_term_code
  FROM student_month WHERE term_sequence = 1
  QUALIFY row_number() OVER (PARTITION BY student_pidm, program_code
    ORDER BY term_start_date NULLS LAST, nullif(term_code, '') NULLS FIRST) = 1
),
counted AS (
  SELECT DISTINCT ON (student_pidm, nullif(program_code, ''), month_end_date)
    student_pidm, program_code, term_sequence, t2t_reten_numer
  FROM student_month WHERE t2t_reten_denom = 1
)
SELECT s.start_term_code, c.term_sequence, count(*) AS n_t2t_denom,
  count(*) FILTER (c.t2t_reten_numer = 1) AS n_t2t_retains,
  count(*) FILTER (c.t2t_reten_numer = 1) / count(*) AS retention_rate
FROM counted c LEFT JOIN starts s
  ON s.student_pidm IS NOT DISTINCT FROM c.student_pidm AND s.program_code IS NOT DISTINCT FROM c.program_code
GROUP BY ALL
