-- Label and assembled features: ten one-hot vectors, then nine numeric inputs (NULL as NaN).
WITH t AS @{enrollment_training_set},
r0 AS (
  SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v IS NULL, v) - 1 AS DOUBLE) AS idx, count(*) OVER () AS k
  FROM (SELECT c_divs AS v, count(*) AS cnt FROM t GROUP BY c_divs)
),
r1 AS (
  SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v IS NULL, v) - 1 AS DOUBLE) AS idx, count(*) OVER () AS k
  FROM (SELECT c_dept AS v, count(*) AS cnt FROM t GROUP BY c_dept)
),
r2 AS (
  SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v IS NULL, v) - 1 AS DOUBLE) AS idx, count(*) OVER () AS k
  FROM (SELECT c_subj AS v, count(*) AS cnt FROM t GROUP BY c_subj)
),
r3 AS (
  SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v IS NULL, v) - 1 AS DOUBLE) AS idx, count(*) OVER () AS k
  FROM (SELECT c_college AS v, count(*) AS cnt FROM t GROUP BY c_college)
),
r4 AS (
  SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v IS NULL, v) - 1 AS DOUBLE) AS idx, count(*) OVER () AS k
  FROM (SELECT c_level AS v, count(*) AS cnt FROM t GROUP BY c_level)
),
r5 AS (
  SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v IS NULL, v) - 1 AS DOUBLE) AS idx, count(*) OVER () AS k
  FROM (SELECT c_coll_lev AS v, count(*) AS cnt FROM t GROUP BY c_coll_lev)
),
r6 AS (
  SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v IS NULL, v) - 1 AS DOUBLE) AS idx, count(*) OVER () AS k
  FROM (SELECT s_program AS v, count(*) AS cnt FROM t GROUP BY s_program)
),
r7 AS (
  SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v IS NULL, v) - 1 AS DOUBLE) AS idx, count(*) OVER () AS k
  FROM (SELECT s_college AS v, count(*) AS cnt FROM t GROUP BY s_college)
),
r8 AS (
  SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v IS NULL, v) - 1 AS DOUBLE) AS idx, count(*) OVER () AS k
  FROM (SELECT s_level AS v, count(*) AS cnt FROM t GROUP BY s_level)
),
r9 AS (
  SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v IS NULL, v) - 1 AS DOUBLE) AS idx, count(*) OVER () AS k
  FROM (SELECT s_coll_lev AS v, count(*) AS cnt FROM t GROUP BY s_coll_lev)
),
rc AS (
  SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v IS NULL, v) - 1 AS DOUBLE) AS idx
  FROM (SELECT c_id AS v, count(*) AS cnt FROM t GROUP BY c_id)
),
lb AS (
  SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v) - 1 AS DOUBLE) AS label
  FROM (SELECT CAST(students_enrolled AS VARCHAR) AS v, count(*) AS cnt FROM t GROUP BY 1)
)
SELECT lb.label, CAST(list_transform(range(CAST(r0.k - 1 AS BIGINT)), lambda x: CASE WHEN x = r0.idx THEN 1.0 ELSE 0.0 END) || list_transform(range(CAST(r1.k - 1 AS BIGINT)), lambda x: CASE WHEN x = r1.idx THEN 1.0 ELSE 0.0 END) || list_transform(range(CAST(r2.k - 1 AS BIGINT)), lambda x: CASE WHEN x = r2.idx THEN 1.0 ELSE 0.0 END) || list_transform(range(CAST(r3.k - 1 AS BIGINT)), lambda x: CASE WHEN x = r3.idx THEN 1.0 ELSE 0.0 END) || list_transform(range(CAST(r4.k - 1 AS BIGINT)), lambda x: CASE WHEN x = r4.idx THEN 1.0 ELSE 0.0 END) || list_transform(range(CAST(r5.k - 1 AS BIGINT)), lambda x: CASE WHEN x = r5.idx THEN 1.0 ELSE 0.0 END) || list_transform(range(CAST(r6.k - 1 AS BIGINT)), lambda x: CASE WHEN x = r6.idx THEN 1.0 ELSE 0.0 END) || list_transform(range(CAST(r7.k - 1 AS BIGINT)), lambda x: CASE WHEN x = r7.idx THEN 1.0 ELSE 0.0 END) || list_transform(range(CAST(r8.k - 1 AS BIGINT)), lambda x: CASE WHEN x = r8.idx THEN 1.0 ELSE 0.0 END) || list_transform(range(CAST(r9.k - 1 AS BIGINT)), lambda x: CASE WHEN x = r9.idx THEN 1.0 ELSE 0.0 END) || [CAST(date_diff('day', DATE '1970-01-01', t.month_end_date) AS DOUBLE), rc.idx, coalesce(CAST(t.c_version AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(t.c_credits AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(t.c_path_order AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(t.s_id AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(t.term_code AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(t.days_into_term AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(t.s_term_seq AS DOUBLE), 'NaN'::DOUBLE)] AS DOUBLE[]) AS features, t.*
FROM t
JOIN r0 ON r0.v IS NOT DISTINCT FROM t.c_divs
JOIN r1 ON r1.v IS NOT DISTINCT FROM t.c_dept
JOIN r2 ON r2.v IS NOT DISTINCT FROM t.c_subj
JOIN r3 ON r3.v IS NOT DISTINCT FROM t.c_college
JOIN r4 ON r4.v IS NOT DISTINCT FROM t.c_level
JOIN r5 ON r5.v IS NOT DISTINCT FROM t.c_coll_lev
JOIN r6 ON r6.v IS NOT DISTINCT FROM t.s_program
JOIN r7 ON r7.v IS NOT DISTINCT FROM t.s_college
JOIN r8 ON r8.v IS NOT DISTINCT FROM t.s_level
JOIN r9 ON r9.v IS NOT DISTINCT FROM t.s_coll_lev
JOIN rc ON rc.v IS NOT DISTINCT FROM t.c_id
JOIN lb ON lb.v = CAST(t.students_enrolled AS VARCHAR)
