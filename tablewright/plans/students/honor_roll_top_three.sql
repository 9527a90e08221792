SELECT student_id, row_number() OVER (ORDER BY gpa DESC, student_id) AS place, first_name, last_name,
       gpa::DOUBLE AS gpa, dept_name
FROM student JOIN department USING (dept_id)
WHERE gpa >= 3.5
QUALIFY place <= 3
