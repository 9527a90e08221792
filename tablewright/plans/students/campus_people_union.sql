SELECT DISTINCT first_name, last_name, 'Student' AS role FROM student
UNION ALL
SELECT DISTINCT first_name, last_name, job_title FROM employee WHERE job_title = 'Instructor'
