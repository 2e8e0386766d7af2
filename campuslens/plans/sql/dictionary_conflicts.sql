-- All rows of column names with two or more distinct comments.
WITH c AS (SELECT owner, table_name, column_name, NULLIF(comments, '') AS comments, object_type FROM column_catalog)
SELECT * FROM c
WHERE column_name IN (SELECT column_name FROM c GROUP BY column_name HAVING count(DISTINCT comments) >= 2)
ORDER BY column_name, comments NULLS LAST
