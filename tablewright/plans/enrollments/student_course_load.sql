SELECT student_id, first_name || ' ' || last_name AS student_name, count(*) AS num_courses,
       sum(credits)::BIGINT AS total_credits, string_agg(course_name, ', ' ORDER BY course_name) AS courses
FROM student JOIN enrollment USING (student_id) JOIN course USING (course_id)
GROUP BY ALL
HAVING num_courses >= 2
