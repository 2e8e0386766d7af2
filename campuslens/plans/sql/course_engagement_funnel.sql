-- Share of enrolments per course and month of term that got as far as each stage.
WITH s AS @{daily_status_one_per_enrolment},
m AS (SELECT DISTINCT term_start_date, month_of_term FROM @{active_roster_year_aware}),
e AS (
  SELECT s.course_code, m.month_of_term, s.student_pidm, s.term_code,
    max(CASE s.status WHEN 'completed' THEN 3 WHEN 'attempted' THEN 2 WHEN 'engaged' THEN 1 ELSE 0 END) AS stage
  FROM s JOIN m ON m.term_start_date IS NOT DISTINCT FROM s.term_start_date
  GROUP BY ALL
)
SELECT course_code, month_of_term, count(*) AS n_enrolments,
  count(*) FILTER (stage >= 1) / count(*) AS engaged_share,
  count(*) FILTER (stage >= 2) / count(*) AS attempted_share,
  count(*) FILTER (stage >= 3) / count(*) AS completed_share
FROM e GROUP BY ALL
