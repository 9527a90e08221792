SELECT student_id, dept_id, dept_name, first_name, last_name, gpa::DOUBLE AS gpa,
       dense_rank() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST) AS dept_rank
FROM student JOIN department USING (dept_id)
QUALIFY dept_rank <= 2
