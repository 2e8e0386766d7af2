-- Documented share per owner and object type.
SELECT owner, object_type, count(*) AS n_columns, count(NULLIF(comments, '')) AS n_documented,
  CAST(count(NULLIF(comments, '')) AS DOUBLE) / count(*) AS documented_share
FROM column_catalog GROUP BY owner, object_type
