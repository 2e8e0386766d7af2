-- Enrolment count as a label: rank by descending frequency, ties by the count's text.
WITH t AS @{enrollment_training_set},
f AS (
  SELECT CAST(students_enrolled AS VARCHAR) AS v, count(*) AS cnt FROM t GROUP BY 1
),
r AS (SELECT v, CAST(row_number() OVER (ORDER BY cnt DESC, v) - 1 AS DOUBLE) AS label FROM f)
SELECT t.*, r.label FROM t JOIN r ON r.v = CAST(t.students_enrolled AS VARCHAR)
