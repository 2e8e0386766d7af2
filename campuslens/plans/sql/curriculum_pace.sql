-- Completion terms against the suggested term, per program version and guide course.
WITH done AS (
  SELECT program_code, program_version, course_number, student_pidm, min(term_sequence) AS term
  FROM @{closed_term_status:since=1900-01-01} WHERE status = 'completed' AND term_sequence IS NOT NULL GROUP BY ALL
),
guide AS (SELECT DISTINCT program_code, program_version, course_number, suggested_term FROM program_guide)
SELECT g.program_code, g.program_version, g.course_number, g.suggested_term,
  count(d.term) AS n_completed,
  count(*) FILTER (d.term < g.suggested_term) AS n_early,
  count(*) FILTER (d.term = g.suggested_term) AS n_on_time,
  count(*) FILTER (d.term > g.suggested_term) AS n_late,
  CAST(avg(d.term - g.suggested_term) AS DOUBLE) AS mean_delay
FROM guide g LEFT JOIN done d USING (program_code, program_version, course_number)
GROUP BY ALL
