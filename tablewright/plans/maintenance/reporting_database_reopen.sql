WITH inserted AS (
    SELECT translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key
    FROM student_change WHERE op = 'INSERT'
),
students AS (
    SELECT student_id, dept_id, gpa, (SELECT count(*) FROM enrollment e WHERE e.student_id = s.student_id) AS taken,
           translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IN (FROM inserted) AS reapplied
    FROM student s
)
SELECT d.dept_id, d.dept_name, count(student_id) AS student_count,
       round(sum(gpa * 100) / count(gpa)) / 100 AS avg_gpa, min(gpa)::DOUBLE AS min_gpa, max(gpa)::DOUBLE AS max_gpa,
       coalesce(sum(taken), 0)::BIGINT AS enrollments, count(*) FILTER (reapplied) AS reapplied_students
FROM department d LEFT JOIN students USING (dept_id)
GROUP BY d.dept_id, d.dept_name
