-- Every pair of an undocumented name and a documented one at most two edits away.
WITH c AS (SELECT column_name, nullif(comments, '') AS comments FROM column_catalog),
m AS (SELECT column_name, count(*) AS n_undocumented FROM c WHERE comments IS NULL GROUP BY column_name),
k AS (
  SELECT column_name AS similar_name, any_value(comments) AS comments_stored
  FROM c WHERE comments IS NOT NULL GROUP BY column_name HAVING count(DISTINCT comments) = 1
)
SELECT column_name, similar_name, CAST(levenshtein(column_name, similar_name) AS INTEGER) AS edits, n_undocumented, comments_stored
FROM m, k WHERE column_name <> similar_name AND levenshtein(column_name, similar_name) <= 2
