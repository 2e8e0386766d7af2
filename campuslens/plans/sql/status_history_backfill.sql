-- Weekly snapshots of several reporting moments, stacked.
SELECT * FROM @{weekly_course_snapshot:as_of=${moment1}}
UNION ALL SELECT * FROM @{weekly_course_snapshot:as_of=${moment2}}
UNION ALL SELECT * FROM @{weekly_course_snapshot:as_of=${moment3}}
