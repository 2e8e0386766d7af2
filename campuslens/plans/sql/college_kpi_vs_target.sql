-- College rates per month against the college's monthly targets.
WITH k AS @{monthly_program_kpis_full_key},
t AS @{college_targets},
s AS (
  SELECT prev_month_end, college_code,
    sum(n_t2t_retains) AS a, sum(n_t2t_denom) AS b, sum(n_otp) AS c, sum(n_otp_denom) AS d,
    sum(n_drops) AS e, sum(n_drop_denom) AS f
  FROM k GROUP BY prev_month_end, college_code
)
SELECT s.prev_month_end, s.college_code,
  CASE WHEN b <> 0 THEN CAST(a AS DOUBLE) / b END AS retention_rate, t.retention_rate AS retention_target,
  CASE WHEN d <> 0 THEN CAST(c AS DOUBLE) / d END AS otp_rate, t.otp_rate AS otp_target,
  CASE WHEN f <> 0 THEN CAST(e AS DOUBLE) / f END AS drop_rate, t.drop_rate AS drop_target
FROM s LEFT JOIN t ON t.prev_month_end = s.prev_month_end AND t.college_code IS NOT DISTINCT FROM s.college_code
