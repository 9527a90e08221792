SELECT enrollment_id, student_id, first_name || ' ' || last_name AS student_name, dept_name, course_name, credits,
       grade, semester
FROM student JOIN department USING (dept_id) JOIN enrollment USING (student_id) JOIN course USING (course_id)
