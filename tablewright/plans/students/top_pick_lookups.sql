WITH richest AS (SELECT dept_id FROM department ORDER BY budget DESC NULLS LAST, dept_id LIMIT 1),
     best AS (SELECT student_id FROM student ORDER BY gpa DESC NULLS LAST, student_id LIMIT 1)
SELECT 'richest_department_students' AS list_name, dept_id AS pick_id, student_id AS member_id, last_name AS name
FROM richest JOIN student USING (dept_id)
UNION
SELECT 'top_student_courses', student_id, course_id, course_name
FROM best JOIN enrollment USING (student_id) JOIN course USING (course_id)
