-- The whole catalog (no search parameters), empty comments as NULL.
SELECT owner, table_name, column_name, NULLIF(comments, '') AS comments, object_type FROM column_catalog
