-- Course outcomes with the course's ticket volume.
WITH o AS @{monthly_course_outcomes},
t AS (SELECT course_number, count(*) AS n, count(*) FILTER (WHERE end_date IS NULL) AS n_open
      FROM @{unified_tickets} WHERE course_number IS NOT NULL GROUP BY course_number)
SELECT o.*, coalesce(t.n, 0) AS n_tickets, coalesce(t.n_open, 0) AS n_open
FROM o LEFT JOIN t ON t.course_number = o.course_number
