-- Same rows as the dictionary_fill_candidates report.
SELECT * FROM @{dictionary_fill_candidates}
