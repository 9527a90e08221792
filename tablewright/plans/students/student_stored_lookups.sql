WITH folded AS (
    SELECT *,
        translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key,
        translate(last_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key
    FROM student
),
found AS (
    SELECT 'by_email' AS lookup_name, * FROM folded WHERE email_key = 'probo.zendrakul@campus.example'
    UNION ALL SELECT 'by_last_name', * FROM folded WHERE name_key = 'zendrakul'
    UNION ALL SELECT 'by_name_prefix', * FROM folded WHERE starts_with(name_key, 'kr')
)
SELECT lookup_name, student_id, first_name, last_name, email, gpa::double AS gpa, dept_id FROM found
