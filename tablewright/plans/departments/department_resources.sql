SELECT d.dept_id, d.dept_name, d.budget::DOUBLE AS budget, count(s.student_id) AS students,
       (SELECT count(*) FROM course c WHERE c.dept_id = d.dept_id) AS courses,
       (SELECT count(*) FROM employee e WHERE e.dept_id = d.dept_id AND e.job_title = 'Instructor') AS instructors,
       round(sum(gpa * 100) / count(gpa)) / 100 AS avg_gpa, min(gpa)::DOUBLE AS min_gpa, max(gpa)::DOUBLE AS max_gpa
FROM department d LEFT JOIN student s USING (dept_id)
GROUP BY d.dept_id, d.dept_name, d.budget
