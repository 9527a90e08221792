SELECT course_id, course_name, dept_name AS offered_by, credits, count(enrollment_id) AS enrolled,
       string_agg(grade, '' ORDER BY grade) AS grade_list, count(enrollment_id) >= 3 AS is_popular
FROM course LEFT JOIN department USING (dept_id) LEFT JOIN enrollment USING (course_id)
GROUP BY ALL
