-- Same rows as the assemble_features report.
SELECT * FROM @{assemble_features}
