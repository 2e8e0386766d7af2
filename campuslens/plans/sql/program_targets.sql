-- Fiscal-year program goals.
SELECT CAST(year(end_date) AS INTEGER) AS fiscal_year, metric_category AS program_code,
  max(CASE WHEN metric = 'T2T Retention' THEN target END) AS t2t,
  max(CASE WHEN metric = 'OTP' THEN target END) AS term_otp,
  max(CASE WHEN metric = 'Drop Rate' THEN target END) AS drop_rate
FROM metric_target
WHERE time_period = 'Fiscal Year' AND metric IN ('T2T Retention', 'OTP', 'Drop Rate')
GROUP BY year(end_date), metric_category
