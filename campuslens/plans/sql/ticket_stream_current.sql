-- One row per ticket; repeated rows of a ticket are exact copies in this feed, so they collapse.
SELECT DISTINCT * FROM @{unified_tickets}
