-- The daily status at the reporting moment.
SELECT * FROM @{daily_status}
