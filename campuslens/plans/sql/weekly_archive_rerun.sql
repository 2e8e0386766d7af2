-- The weekly snapshot of the previous daily run.
SELECT * FROM @{weekly_course_snapshot:as_of=${earlier}}
