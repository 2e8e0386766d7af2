-- Enrolment rows without the orientation course, with their course-month size.
WITH e AS (
  SELECT month_end_date, NULLIF(c_id, '') AS c_id, c_version, c_credits, c_path_order,
    NULLIF(c_divs, '') AS c_divs, NULLIF(c_dept, '') AS c_dept, NULLIF(c_subj, '') AS c_subj,
    NULLIF(c_college, '') AS c_college, NULLIF(c_level, '') AS c_level,
    NULLIF(c_coll_lev, '') AS c_coll_lev, s_id, NULLIF(s_program, '') AS s_program,
    NULLIF(s_college, '') AS s_college, NULLIF(s_level, '') AS s_level,
    NULLIF(s_coll_lev, '') AS s_coll_lev, term_code, days_into_term, s_term_seq
  FROM course_enrollment
),
n AS (SELECT c_id, month_end_date, count(DISTINCT s_id) AS students_enrolled FROM e GROUP BY ALL)
SELECT e.*, n.students_enrolled
FROM e JOIN n ON n.c_id = e.c_id AND n.month_end_date = e.month_end_date
WHERE e.c_id <> 'ORA1'
