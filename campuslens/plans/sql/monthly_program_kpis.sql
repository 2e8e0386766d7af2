-- Ten zero-filled measures; families matched on month, program and version only.
WITH d AS @{monthly_drops}, r AS @{monthly_retention}, h AS @{monthly_headcount}, o AS @{monthly_on_time_progress},
k AS (
  SELECT prev_month_end, college_code, level_code, program_code, program_version FROM d
  UNION SELECT prev_month_end, college_code, level_code, program_code, program_version FROM r
  UNION SELECT prev_month_end, college_code, level_code, program_code, program_version FROM h
  UNION SELECT prev_month_end, college_code, level_code, program_code, program_version FROM o
)
SELECT k.*,
  CAST(coalesce(h.n_actives, 0) AS BIGINT) AS n_actives, CAST(coalesce(h.n_newbies, 0) AS BIGINT) AS n_newbies,
  CAST(coalesce(h.n_grads, 0) AS BIGINT) AS n_grads, CAST(coalesce(d.n_drop_returns, 0) AS BIGINT) AS n_drop_returns,
  CAST(coalesce(d.n_drops, 0) AS BIGINT) AS n_drops, CAST(coalesce(d.n_drop_denom, 0) AS BIGINT) AS n_drop_denom,
  CAST(coalesce(r.n_t2t_retains, 0) AS BIGINT) AS n_t2t_retains, CAST(coalesce(r.n_t2t_denom, 0) AS BIGINT) AS n_t2t_denom,
  CAST(coalesce(o.n_otp_denom, 0) AS BIGINT) AS n_otp_denom, CAST(coalesce(o.n_otp, 0) AS BIGINT) AS n_otp
FROM k
LEFT JOIN d ON d.prev_month_end = k.prev_month_end AND d.program_code = k.program_code AND d.program_version = k.program_version
LEFT JOIN r ON r.prev_month_end = k.prev_month_end AND r.program_code = k.program_code AND r.program_version = k.program_version
LEFT JOIN h ON h.prev_month_end = k.prev_month_end AND h.program_code = k.program_code AND h.program_version = k.program_version
LEFT JOIN o ON o.prev_month_end = k.prev_month_end AND o.program_code = k.program_code AND o.program_version = k.program_version
