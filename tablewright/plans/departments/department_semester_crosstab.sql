SELECT dept_id, dept_name, count(*) FILTER (semester = '2024-Fall') AS fall_2024,
       count(*) FILTER (semester = '2025-Spring') AS spring_2025, count(*) AS total
FROM enrollment JOIN student USING (student_id) JOIN department USING (dept_id)
GROUP BY ALL
