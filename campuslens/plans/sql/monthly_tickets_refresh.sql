-- Same rows as the unified_tickets report.
SELECT * FROM @{unified_tickets}
