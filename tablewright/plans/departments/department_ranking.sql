WITH totals AS (
    SELECT dept_id, dept_name, count(*) AS student_count, sum(gpa * 100)::BIGINT AS points, count(gpa) AS graded
    FROM department JOIN student USING (dept_id)
    GROUP BY ALL
    HAVING graded > 0
)
SELECT dept_id, dept_name, student_count, round(points / graded) / 100 AS avg_gpa,
       rank() OVER (ORDER BY points / graded DESC) AS dept_rank, points > 300 * graded AS above_three
FROM totals
