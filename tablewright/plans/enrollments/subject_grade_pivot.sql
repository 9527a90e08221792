WITH taken AS (
    SELECT student_id, grade,
           translate(course_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS title
    FROM enrollment JOIN course USING (course_id)
)
SELECT student_id, first_name, max(grade) FILTER (contains(title, 'database')) AS database_grade,
       max(grade) FILTER (contains(title, 'algorithm')) AS algo_grade,
       max(grade) FILTER (contains(title, 'calculus')) AS calc_grade
FROM student LEFT JOIN taken USING (student_id)
GROUP BY ALL
