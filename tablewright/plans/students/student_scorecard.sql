WITH letters(bound, letter) AS (VALUES (3.7, 'A'), (3.3, 'B+'), (3.0, 'B'), (2.0, 'C')),
     awards(bound, amount) AS (VALUES (3.8, 5000), (3.5, 3000), (3.0, 1000))
SELECT student_id, dept_name, gpa::DOUBLE AS gpa, rank() OVER (ORDER BY gpa DESC NULLS LAST) AS class_rank,
       rank() OVER (PARTITION BY dept_id ORDER BY gpa DESC NULLS LAST) AS dept_rank,
       round(1000 * (rank() OVER (ORDER BY gpa NULLS FIRST) - 1) / greatest(count(*) OVER () - 1, 1)) / 10
           AS percentile,
       coalesce((SELECT arg_max(letter, bound) FROM letters WHERE bound <= student.gpa), 'F') AS grade,
       coalesce((SELECT max(amount) FROM awards WHERE bound <= student.gpa), 0)::BIGINT AS scholarship,
       if(gpa * 100 > (SELECT round(sum(gpa * 100) / count(gpa))::BIGINT FROM student), 'up', 'down') AS vs_avg
FROM student JOIN department USING (dept_id)
