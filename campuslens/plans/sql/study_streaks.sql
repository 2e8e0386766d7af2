-- Each enrolment's days in the order of the calendar: streaks of active weeks and pauses.
WITH e AS (
  SELECT DISTINCT student_pidm, nullif(program_code, '') AS program_code, nullif(term_code, '') AS term_code,
    nullif(course_number, '') AS course_number, term_start_date, term_end_date,
    least(term_end_date, CAST(TIMESTAMP '${as_of}' AS DATE)) AS until
  FROM assessment_result
  WHERE course_assign = 1 AND term_end_date IS NOT NULL AND term_start_date <= least(term_end_date, CAST(TIMESTAMP '${as_of}' AS DATE))
),
d AS (
  SELECT e.*, list_sort(list(DISTINCT g.calendar_date) FILTER (g.calendar_date IS NOT NULL)) AS days
  FROM e LEFT JOIN engagement g ON g.student_pidm = e.student_pidm AND g.course_number = e.course_number
    AND g.n_complete > 0 AND g.calendar_date BETWEEN e.term_start_date AND e.until
  GROUP BY ALL
),
calendar AS (  -- every window day, with the number of active days up to it: days of a pause share that number
  SELECT d.* EXCLUDE (days), day, list_contains(coalesce(days, []), day) AS active,
    len(list_filter(coalesce(days, []), lambda x: x <= day)) AS active_before
  FROM d, unnest(generate_series(CAST(term_start_date AS TIMESTAMP), CAST(until AS TIMESTAMP), INTERVAL 1 DAY)) AS u(moment),
    LATERAL (SELECT CAST(moment AS DATE) AS day)
),
pauses AS (
  SELECT student_pidm, program_code, term_code, course_number, term_start_date, term_end_date,
    active_before, count(*) FILTER (NOT active) AS pause
  FROM calendar GROUP BY ALL
),
weeks AS (
  SELECT DISTINCT student_pidm, program_code, term_code, course_number, term_start_date, term_end_date,
    date_trunc('week', day) AS week FROM calendar WHERE active
),
islands AS (
  SELECT * EXCLUDE (week), week - INTERVAL 7 DAY * row_number() OVER (
    PARTITION BY student_pidm, program_code, term_code, course_number, term_start_date, term_end_date ORDER BY week) AS island
  FROM weeks
),
streaks AS (SELECT *, count(*) AS weeks FROM islands GROUP BY ALL)
SELECT p.student_pidm, p.program_code, p.term_code, p.course_number, p.term_start_date, p.term_end_date,
  CAST(max(p.active_before) AS INTEGER) AS n_active_days,
  CAST(coalesce((SELECT max(weeks) FROM streaks s WHERE s.student_pidm = p.student_pidm
    AND s.program_code IS NOT DISTINCT FROM p.program_code AND s.term_code = p.term_code
    AND s.course_number = p.course_number AND s.term_start_date = p.term_start_date
    AND s.term_end_date = p.term_end_date), 0) AS INTEGER) AS longest_streak_weeks,
  CAST(max(p.pause) AS INTEGER) AS longest_pause_days,
  CAST(arg_max(p.pause, p.active_before) AS INTEGER) AS current_pause_days
FROM pauses p
GROUP BY ALL
