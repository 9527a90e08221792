WITH batch AS (
    SELECT email, min(seq) AS seq, first(dept_id ORDER BY seq) AS new_dept,
           last(first_name ORDER BY seq) AS new_first, last(last_name ORDER BY seq) AS new_last,
           last(gpa ORDER BY seq) AS new_gpa
    FROM student_change
    WHERE op = 'INSERT' AND email IS NOT NULL
    GROUP BY email
)
SELECT student_id, first_name, last_name, email, gpa::DOUBLE AS gpa, dept_id, 'untouched' AS action
FROM student ANTI JOIN batch USING (email)
UNION ALL
SELECT student_id, new_first, new_last, email, new_gpa, dept_id, 'updated' FROM student JOIN batch USING (email)
UNION ALL
SELECT (SELECT coalesce(max(student_id), 0) FROM student) + row_number() OVER (ORDER BY seq),
       new_first, new_last, email, new_gpa, new_dept, 'inserted'
FROM batch ANTI JOIN student USING (email)
