WITH sizes AS (
    SELECT dept_id, count(*) AS students, round(sum(gpa * 100) / count(gpa)) / 100 AS dept_avg
    FROM student
    GROUP BY dept_id
), best AS (
    SELECT dept_id, first_name || ' ' || last_name AS top_student, gpa::DOUBLE AS top_gpa
    FROM student
    QUALIFY row_number() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST, student_id) = 1
)
SELECT dept_id, dept_name, coalesce(students, 0) AS students, dept_avg,
       (SELECT round(sum(gpa * 100) / count(gpa)) / 100 FROM student) AS overall_avg, top_student, top_gpa
FROM department LEFT JOIN sizes USING (dept_id) LEFT JOIN best USING (dept_id)
