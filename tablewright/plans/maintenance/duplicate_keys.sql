WITH keyed(table_name, key_columns, key_values, row_id) AS (
    SELECT 'student', 'email', [email], student_id FROM student WHERE email IS NOT NULL
    UNION ALL
    SELECT 'shop_customer', 'email', [email], customer_id FROM shop_customer WHERE email IS NOT NULL
    UNION ALL
    SELECT 'enrollment', 'student_id,course_id,semester', [student_id::VARCHAR, course_id::VARCHAR, semester],
           enrollment_id
    FROM enrollment
    WHERE semester IS NOT NULL
)
SELECT table_name, key_columns, min(row_id) AS first_id, max(row_id) AS last_id, count(*) AS row_count
FROM keyed
GROUP BY table_name, key_columns, key_values
HAVING count(*) > 1
