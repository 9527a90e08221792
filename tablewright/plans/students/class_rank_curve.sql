WITH ranked AS (
    SELECT student_id, gpa::DOUBLE AS gpa, row_number() OVER untied AS row_num, rank() OVER tied AS gpa_rank,
           dense_rank() OVER tied AS gpa_dense_rank, ntile(4) OVER untied AS quartile, ntile(10) OVER untied AS decile
    FROM student
    WINDOW tied AS (ORDER BY gpa DESC NULLS LAST), untied AS (ORDER BY gpa DESC NULLS LAST, student_id)
)
SELECT *, ['A+', 'A', 'A', 'B', 'B', 'C', 'C', 'D', 'D', 'D'][decile] AS curved_grade
FROM ranked
