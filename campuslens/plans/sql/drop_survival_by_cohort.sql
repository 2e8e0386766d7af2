-- Product-limit estimate of the share of each start-term cohort that has not dropped.
WITH entry AS (
  SELECT student_pidm, program_code, min(month_end_date) AS entered, arg_min(nullif(term_code, ''), month_end_date) AS start_term_code
  FROM student_month WHERE new_start = 1 GROUP BY ALL
),
ends AS (
  SELECT e.*, coalesce(min(m.month_end_date) FILTER (m.drops = 1 OR m.grad = 1), max(m.month_end_date)) AS ended
  FROM entry e JOIN student_month m ON m.student_pidm = e.student_pidm AND m.program_code = e.program_code
    AND m.month_end_date >= e.entered
  GROUP BY ALL
),
followed AS (
  SELECT start_term_code, datediff('month', entered, ended) + 1 AS months,
    EXISTS (SELECT 1 FROM student_month m WHERE m.student_pidm = ends.student_pidm AND m.program_code = ends.program_code
      AND m.month_end_date = ends.ended AND m.drops = 1) AS dropped
  FROM ends
),
grid AS (SELECT start_term_code, unnest(generate_series(1, max(months))) AS month_number FROM followed GROUP BY start_term_code),
cells AS (
  SELECT g.start_term_code, g.month_number, count(*) AS n_at_risk,
    count(*) FILTER (f.dropped AND f.months = g.month_number) AS n_dropped
  FROM grid g JOIN followed f ON f.start_term_code IS NOT DISTINCT FROM g.start_term_code AND f.months >= g.month_number
  GROUP BY ALL
)
SELECT start_term_code, CAST(month_number AS INTEGER) AS month_number, n_at_risk, n_dropped,
  product(1 - n_dropped / n_at_risk) OVER (PARTITION BY start_term_code ORDER BY month_number) AS survival
FROM cells
