WITH counts(table_name, key_columns, row_count, distinct_keys) AS (
    SELECT 'student', 'last_name', count(*), count(DISTINCT [last_name]) FROM student
    UNION ALL SELECT 'student', 'dept_id', count(*), count(DISTINCT [dept_id]) FROM student
    UNION ALL SELECT 'student', 'dept_id,gpa', count(*), count(DISTINCT row(dept_id, gpa)) FROM student
    UNION ALL SELECT 'enrollment', 'course_id', count(*), count(DISTINCT course_id) FROM enrollment
    UNION ALL SELECT 'enrollment', 'student_id', count(*), count(DISTINCT student_id) FROM enrollment
    UNION ALL SELECT 'enrollment', 'student_id,course_id', count(*), count(DISTINCT row(student_id, course_id))
              FROM enrollment
    UNION ALL SELECT 'enrollment', 'student_id,course_id,semester', count(*),
                     count(DISTINCT row(student_id, course_id, semester))
              FROM enrollment
    UNION ALL SELECT 'course', 'dept_id', count(*), count(DISTINCT [dept_id]) FROM course
)
SELECT *, row_count / nullif(distinct_keys, 0) AS rows_per_key FROM counts
