WITH latest AS (
    SELECT * FROM student_change WHERE student_id IS NOT NULL AND op IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY seq DESC) = 1
),
compared AS (
    SELECT c.student_id, c.op, s.student_id IS NOT NULL AS was_stored, concat_ws(',',
        CASE WHEN c.first_name IS DISTINCT FROM s.first_name THEN 'first_name' END,
        CASE WHEN c.last_name IS DISTINCT FROM s.last_name THEN 'last_name' END,
        CASE WHEN c.op = 'INSERT' AND c.email IS DISTINCT FROM s.email THEN 'email' END,
        CASE WHEN c.gpa IS DISTINCT FROM s.gpa THEN 'gpa' END,
        CASE WHEN c.op = 'INSERT' AND c.dept_id IS DISTINCT FROM s.dept_id THEN 'dept_id' END) AS changed
    FROM latest c LEFT JOIN student s ON s.student_id = c.student_id
)
SELECT 'student' AS table_name, student_id AS row_id,
    CASE WHEN NOT was_stored THEN 'only_live' WHEN op = 'DELETE' THEN 'only_restored' ELSE 'changed' END AS difference,
    CASE WHEN difference = 'changed' THEN changed END AS changed_columns
FROM compared WHERE if(was_stored, op = 'DELETE' OR changed <> '', op = 'INSERT')
