-- Undocumented rows whose column name has exactly one distinct comment anywhere.
WITH c AS (SELECT owner, table_name, column_name, NULLIF(comments, '') AS comments FROM column_catalog),
one AS (
  SELECT column_name, min(comments) AS stored FROM c WHERE comments IS NOT NULL
  GROUP BY column_name HAVING count(DISTINCT comments) = 1
)
SELECT c.table_name, c.column_name, CAST(NULL AS VARCHAR) AS comments, one.stored AS comments_stored
FROM c JOIN one ON one.column_name = c.column_name
WHERE c.comments IS NULL
