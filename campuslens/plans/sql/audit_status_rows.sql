-- Rows per status in the end-of-term status table.
SELECT status, count(*) AS n FROM @{closed_term_status} GROUP BY status
