-- One comment for names whose conflicting comments differ only in case or white space.
WITH c AS (SELECT column_name, nullif(comments, '') AS comments FROM column_catalog),
k AS (
  SELECT column_name, comments, count(*) AS n,
    lower(trim(regexp_replace(comments, '[ \t\r\n]+', ' ', 'g'))) AS meaning
  FROM c WHERE comments IS NOT NULL GROUP BY ALL
),
n AS (
  SELECT column_name, count(*) AS n_comments, count(DISTINCT meaning) AS n_meanings,
    first(comments ORDER BY n DESC, comments) AS most
  FROM k GROUP BY column_name HAVING count(*) >= 2
)
SELECT column_name, n_comments, n_meanings, CASE WHEN n_meanings = 1 THEN most END AS master_comment,
  CASE WHEN n_meanings = 1 THEN (SELECT count(*) FROM c WHERE c.column_name = n.column_name AND c.comments IS DISTINCT FROM most)
       ELSE 0 END AS n_rows_changed
FROM n
