SELECT 'public' AS audience, student_id, first_name, last_name FROM student
UNION ALL BY NAME
SELECT 'advisor' AS audience, student_id, first_name, last_name, gpa::DOUBLE AS gpa, dept_name
FROM student JOIN department USING (dept_id)
UNION ALL BY NAME
SELECT 'registrar' AS audience, student_id, first_name, last_name, course_name, grade, semester
FROM student JOIN enrollment USING (student_id) JOIN course USING (course_id)
