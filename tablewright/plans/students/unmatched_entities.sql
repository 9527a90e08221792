SELECT 'student' AS entity, student_id AS entity_id, last_name AS name
FROM student ANTI JOIN enrollment USING (student_id)
UNION ALL
SELECT 'course', course_id, course_name FROM course ANTI JOIN enrollment USING (course_id)
UNION ALL
SELECT 'department', dept_id, dept_name FROM department ANTI JOIN student USING (dept_id)
