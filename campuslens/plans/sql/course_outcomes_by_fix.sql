-- Course completion by the last ticket closed before the enrolments began.
WITH s AS (
  SELECT student_pidm, program_code, term_code, course_number, term_start_date,
    max(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS completed
  FROM @{closed_term_status:since=0001-01-01} WHERE term_start_date IS NOT NULL GROUP BY ALL
),
t AS (SELECT DISTINCT course_number, CAST(end_date AS DATE) AS end_date FROM @{unified_tickets}),
e AS (
  SELECT s.*, (SELECT max(end_date) FROM t WHERE t.course_number = s.course_number AND t.end_date <= s.term_start_date) AS last_fix_date
  FROM s
),
g AS (
  SELECT course_number, last_fix_date, count(*) AS n_enrolments, CAST(sum(completed) AS BIGINT) AS n_completed,
    sum(completed) / count(*) AS completed_share
  FROM e GROUP BY ALL
)
SELECT *, completed_share - lag(completed_share) OVER (PARTITION BY course_number ORDER BY last_fix_date NULLS FIRST) AS share_change
FROM g
