SELECT student_id, first_name, last_name, gpa::DOUBLE AS gpa,
       student_id IN (SELECT student_id FROM enrollment WHERE grade = 'A') AS has_a,
       student_id NOT IN (SELECT student_id FROM enrollment WHERE grade <> 'A') AS all_a
FROM student SEMI JOIN enrollment USING (student_id)
WHERE has_a OR all_a
