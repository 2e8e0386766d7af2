-- Fiscal-year program rates (July-June years) against the program's goals.
WITH k AS @{monthly_program_kpis_full_key},
g AS @{program_targets},
s AS (
  SELECT CAST(year(prev_month_end) + CASE WHEN month(prev_month_end) > 6 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
    program_code, sum(n_t2t_retains) AS a, sum(n_t2t_denom) AS b, sum(n_otp) AS c, sum(n_otp_denom) AS d,
    sum(n_drops) AS e, sum(n_drop_denom) AS f
  FROM k GROUP BY 1, 2
)
SELECT s.fiscal_year, s.program_code,
  CASE WHEN b <> 0 THEN CAST(a AS DOUBLE) / b END AS t2t_rate, g.t2t AS t2t_goal,
  CASE WHEN d <> 0 THEN CAST(c AS DOUBLE) / d END AS otp_rate, g.term_otp AS otp_goal,
  CASE WHEN f <> 0 THEN CAST(e AS DOUBLE) / f END AS drop_rate, g.drop_rate AS drop_goal
FROM s LEFT JOIN g ON g.fiscal_year = s.fiscal_year AND g.program_code = s.program_code
