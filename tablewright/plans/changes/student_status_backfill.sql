SELECT if(gpa < 2.0, 'probation', if(gpa < 3.0, 'good standing', 'honor')) AS status, count(*) AS student_count,
       round(sum(gpa * 100) / count(gpa)) / 100 AS avg_gpa
FROM student
GROUP BY status
