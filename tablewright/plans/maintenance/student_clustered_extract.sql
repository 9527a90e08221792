SELECT student_id, dept_id, gpa::DOUBLE AS gpa, first_name, last_name FROM student WHERE gpa >= 3.5
