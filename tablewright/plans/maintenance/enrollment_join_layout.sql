SELECT student.dept_id AS student_dept_id, course.dept_id AS course_dept_id, count(*) AS enrollment_count,
       count(DISTINCT student_id) AS student_count, sum(credits)::BIGINT AS total_credits
FROM student JOIN enrollment USING (student_id) JOIN course USING (course_id)
GROUP BY ALL
