-- Daily activity per student across the three feeds.
WITH u AS (
  SELECT student_pidm, calendar_date AS d, count(*) AS n_unit_rows, coalesce(sum(n_complete), 0) AS units
  FROM engagement WHERE calendar_date IS NOT NULL GROUP BY ALL
),
o AS (
  SELECT student_pidm, assess_date AS d, count(DISTINCT assess_attempt_id) AS n
  FROM objective_attempt WHERE assess_date IS NOT NULL GROUP BY ALL
),
t AS (
  SELECT student_pidm, CAST(task_submit_date AS DATE) AS d, count(DISTINCT actionlogid) AS n
  FROM task_submission WHERE task_submit_date IS NOT NULL GROUP BY ALL
),
k AS (SELECT student_pidm, d FROM u UNION SELECT student_pidm, d FROM o UNION SELECT student_pidm, d FROM t)
SELECT k.student_pidm, k.d AS activity_date,
  CAST(coalesce(u.n_unit_rows, 0) AS BIGINT) AS n_unit_rows,
  CAST(coalesce(u.units, 0) AS BIGINT) AS units_completed,
  CAST(coalesce(o.n, 0) AS BIGINT) AS n_objective_attempts,
  CAST(coalesce(t.n, 0) AS BIGINT) AS n_task_submissions
FROM k
LEFT JOIN u ON u.student_pidm = k.student_pidm AND u.d = k.d
LEFT JOIN o ON o.student_pidm = k.student_pidm AND o.d = k.d
LEFT JOIN t ON t.student_pidm = k.student_pidm AND t.d = k.d
