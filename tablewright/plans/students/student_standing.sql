WITH letters(bound, letter) AS (VALUES (3.7, 'A'), (3.3, 'B+'), (3.0, 'B'), (2.7, 'C+'), (2.0, 'C'), (1.0, 'D'))
SELECT student_id, coalesce(dept_name, 'No Department') AS department, gpa::DOUBLE AS gpa,
       coalesce((SELECT arg_max(letter, bound) FROM letters WHERE bound <= student.gpa), 'F') AS letter_grade,
       if(gpa >= 2.0, 'PASS', 'FAIL') AS pass_fail,
       if(gpa >= 3.5, 'Honor Roll', if(gpa >= 2.0, 'Good Standing', 'Probation')) AS standing,
       if(gpa >= 3.5, coalesce(MAP {1: 'CS Honor Student', 2: 'Math Honor Student'}[dept_id], 'Honor Student'), NULL)
           AS honor_title
FROM student LEFT JOIN department USING (dept_id)
