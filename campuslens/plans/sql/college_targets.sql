-- Fifteen monthly targets per college and month.
SELECT end_date AS prev_month_end, metric_category AS college_code,
  max(CASE WHEN metric = 'T2T Retention' THEN target END) AS retention_rate,
  max(CASE WHEN metric = 'OTP' THEN target END) AS otp_rate,
  max(CASE WHEN metric = 'Completion Rate' THEN target END) AS completion_rate,
  max(CASE WHEN metric = 'Drop Rate' THEN target END) AS drop_rate,
  max(CASE WHEN metric = 'Enroll' THEN target END) AS enroll,
  max(CASE WHEN metric = 'Matric' THEN target END) AS matric,
  max(CASE WHEN metric = 'Graduates' THEN target END) AS graduates,
  max(CASE WHEN metric = 'OA Avg Balance' THEN target END) AS oa_avg_balance,
  max(CASE WHEN metric = 'OA Avg Discrimination' THEN target END) AS oa_avg_discrimination,
  max(CASE WHEN metric = 'OA Avg Reliability' THEN target END) AS oa_avg_reliability,
  max(CASE WHEN metric = 'OA Pass Rate' THEN target END) AS oa_pct_pr_in_thresh,
  max(CASE WHEN metric = 'PA Avg Balance' THEN target END) AS pa_avg_balance,
  max(CASE WHEN metric = 'PA Avg Discrimination' THEN target END) AS pa_avg_discrimination,
  max(CASE WHEN metric = 'PA Avg Reliability' THEN target END) AS pa_avg_reliability,
  max(CASE WHEN metric = 'PA PCT PR IN THRESH' THEN target END) AS pa_pct_pr_in_thresh
FROM metric_target
WHERE time_period = 'Month'
  AND metric_category IN ('INST', 'Overall', 'GE', 'BU', 'IT', 'HE', 'TC')
  AND CAST(date_trunc('month', end_date) AS TIMESTAMP) < TIMESTAMP '${as_of}'
GROUP BY end_date, metric_category
