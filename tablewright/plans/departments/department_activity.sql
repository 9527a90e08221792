SELECT dept_id, dept_name,
       ['idle', 'students_only', 'courses_only', 'students_and_courses'][
           1 + if(dept_id IN (SELECT dept_id FROM student), 1, 0) + if(dept_id IN (SELECT dept_id FROM course), 2, 0)
       ] AS activity
FROM department
