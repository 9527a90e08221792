SELECT dept_id, count(student_id) AS student_count,
       string_agg(first_name, ', ' ORDER BY first_name) AS student_list,
       'Department: ' || dept_name || ' | Students: ' || count(student_id) || ' | Avg GPA: '
           || (round(sum(gpa * 100) / count(gpa))::BIGINT * 0.01) AS summary_line
FROM department LEFT JOIN student USING (dept_id)
GROUP BY dept_id, dept_name
