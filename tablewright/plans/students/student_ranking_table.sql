WITH letters(bound, letter) AS (VALUES (3.7, 'A'), (3.0, 'B'), (2.0, 'C'))
SELECT student_id, row_number() OVER (ORDER BY gpa DESC NULLS LAST, student_id) AS rank_num,
       first_name || ' ' || last_name AS student_name, gpa::DOUBLE AS gpa,
       if(gpa >= 3.5, 'Honor Roll', 'Regular') AS honor_status,
       first_name || ' ' || last_name || ' (' || gpa || ') = '
           || coalesce((SELECT arg_max(letter, bound) FROM letters WHERE bound <= student.gpa), 'F') AS report_line,
       count(*) OVER () AS total_students
FROM student
