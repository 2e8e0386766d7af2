-- Pre-assessment roster rows attempted on or after the term start (no upper bound).
WITH r AS @{active_roster}
SELECT DISTINCT r.student_pidm, r.course_number,
  CAST(CASE WHEN EXISTS (
         SELECT 1 FROM objective_attempt o
         WHERE o.student_pidm = r.student_pidm AND o.assessment_code = r.assessment_code
           AND o.assess_date >= r.term_start_date) THEN 1 ELSE 0 END AS INTEGER) AS preasmt_atmpt
FROM r
WHERE r.assessment_sub_type LIKE 'Pre%'
