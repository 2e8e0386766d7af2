-- Same rows as the monthly_program_kpis report.
SELECT * FROM @{monthly_program_kpis}
