-- Retention, on-time progress and drop rates per five-key row.
SELECT prev_month_end, college_code, level_code, program_code, program_version,
  CASE WHEN n_t2t_denom <> 0 THEN CAST(n_t2t_retains AS DOUBLE) / n_t2t_denom END AS retention_rate,
  CASE WHEN n_otp_denom <> 0 THEN CAST(n_otp AS DOUBLE) / n_otp_denom END AS otp_rate,
  CASE WHEN n_drop_denom <> 0 THEN CAST(n_drops AS DOUBLE) / n_drop_denom END AS drop_rate
FROM @{monthly_program_kpis_full_key}
