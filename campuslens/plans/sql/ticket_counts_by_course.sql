-- Tickets per course and source with the number still open.
SELECT course_number, tool, count(*) AS n_tickets, count(*) FILTER (WHERE end_date IS NULL) AS n_open
FROM @{unified_tickets} GROUP BY course_number, tool
