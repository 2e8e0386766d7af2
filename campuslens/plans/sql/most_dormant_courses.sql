-- The ten courses of each development team with the most dormant enrolments.
WITH s AS (
  SELECT course_code, student_pidm, term_code, max(CASE WHEN status = 'dormant' THEN 1 ELSE 0 END) AS dormant
  FROM @{daily_status_one_per_enrolment} WHERE term_start_date <= TIMESTAMP '${as_of}'
  GROUP BY ALL
),
c AS (SELECT course_code, count(*) AS n_enrolments, CAST(sum(dormant) AS BIGINT) AS n_dormant FROM s GROUP BY course_code),
t AS (
  SELECT DISTINCT course_number AS course_code,
    CASE WHEN college_code = 'LA' THEN 'GE' ELSE nullif(college_code, '') END AS pdev_team
  FROM course_version
)
SELECT pdev_team,
  CAST(row_number() OVER (PARTITION BY pdev_team ORDER BY n_dormant DESC, n_enrolments, course_code) AS INTEGER) AS rank,
  course_code, n_enrolments, n_dormant, n_dormant / n_enrolments AS dormant_share
FROM c JOIN t USING (course_code) WHERE n_dormant > 0
QUALIFY rank <= 10
