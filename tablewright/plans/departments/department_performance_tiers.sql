WITH placed AS (
    SELECT student_id, dept_id, gpa::DOUBLE AS gpa,
           row_number() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST, student_id) AS dept_rank,
           count(*) OVER (PARTITION BY dept_id) AS total_in_dept,
           sum(gpa) OVER (PARTITION BY dept_id ORDER BY student_id) AS so_far
    FROM student
    WHERE dept_id IS NOT NULL
)
SELECT * EXCLUDE (so_far),
       CASE WHEN dept_rank = 1 THEN 'Top Student' WHEN dept_rank <= 3 THEN 'High Performer'
            WHEN dept_rank <= total_in_dept // 2 THEN 'Above Average' ELSE 'Below Average' END AS performance_category,
       so_far::DOUBLE AS dept_running_total
FROM placed
