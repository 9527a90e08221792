WITH added AS (
    FROM student_change ANTI JOIN student USING (email)
    WHERE op = 'INSERT' AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) = 1
)
SELECT student_id, first_name, last_name, email, gpa::DOUBLE AS gpa, dept_id, NULL::BIGINT AS source_seq FROM student
UNION ALL
SELECT (SELECT coalesce(max(student_id), 0) FROM student) + row_number() OVER (ORDER BY seq),
       first_name, last_name, email, gpa, dept_id, seq
FROM added
