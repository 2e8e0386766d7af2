-- Every distinct stored comment for undocumented rows of base tables, once per owner's table row and catalog row.
WITH c AS (SELECT owner, table_name, column_name, NULLIF(comments, '') AS comments, object_type FROM column_catalog),
t AS (SELECT DISTINCT owner, table_name FROM c WHERE object_type = 'TABLE'),
k AS (SELECT DISTINCT column_name, comments FROM c WHERE comments IS NOT NULL)
SELECT c.table_name, c.column_name, CAST(NULL AS VARCHAR) AS comments, k.comments AS comments_stored
FROM c JOIN t ON t.table_name = c.table_name
JOIN c AS same ON same.table_name = c.table_name AND same.column_name = c.column_name
JOIN k ON k.column_name = c.column_name
WHERE c.comments IS NULL
