SELECT student_id, dept_name, gpa::DOUBLE AS gpa, dense_rank() OVER (ORDER BY gpa DESC NULLS LAST) AS class_rank,
       ['Top 25%', 'Q2', 'Q3', 'Bottom 25%'][ntile(4) OVER (ORDER BY gpa DESC NULLS LAST, student_id)] AS quartile,
       coalesce((SELECT arg_max(letter, bound)
                 FROM (VALUES (3.7, 'A'), (3.3, 'B+'), (3.0, 'B'), (2.0, 'C')) scale(bound, letter)
                 WHERE bound <= student.gpa), 'F') AS grade,
       round((gpa * (SELECT count(gpa) FROM student) - (SELECT sum(gpa) FROM student)) * 100
             / (SELECT count(gpa) FROM student)) / 100 AS vs_avg,
       rank() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST) = 1 AS dept_top
FROM student JOIN department USING (dept_id)
