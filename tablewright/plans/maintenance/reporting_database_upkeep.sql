WITH admitted AS (
    SELECT student_id, email, dept_id FROM student_change ANTI JOIN student USING (student_id)
    WHERE op = 'INSERT' AND student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY seq) = 1
),
students AS (SELECT student_id, email, dept_id FROM student UNION ALL FROM admitted),
kept AS (SELECT student_id FROM enrollment WHERE (semester = '2025-Fall' AND grade = 'W') IS NOT TRUE)
SELECT student_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key,
       dept_id, (SELECT count(*) FROM kept WHERE kept.student_id = students.student_id) AS enrollments
FROM students
