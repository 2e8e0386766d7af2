-- Same rows as the college_targets report.
SELECT * FROM @{college_targets}
