-- Weekly history rows per run date, week and month of term.
SELECT date_run, week_of_month, month_of_term, count(*) AS n
FROM @{weekly_course_snapshot}
GROUP BY date_run, week_of_month, month_of_term
