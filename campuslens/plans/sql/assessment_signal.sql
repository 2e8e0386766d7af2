-- Attempt and completion maxima per student, term and course, category 'Assessment'.
SELECT student_pidm, term_code, course_number,
  CAST(max(assessment_pass + assessment_fail) AS INTEGER) AS oa_atmpt,
  CAST(max(course_completion) AS INTEGER) AS completed
FROM assessment_result
WHERE assessment_category = 'Assessment'
GROUP BY student_pidm, term_code, course_number
