-- Distinct roster students per month of term.
SELECT month_of_term, count(DISTINCT student_pidm) AS n FROM @{active_roster} GROUP BY month_of_term
