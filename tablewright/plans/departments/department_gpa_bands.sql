SELECT dept_id, dept_name, count(student_id) AS total,
       count(*) FILTER (gpa >= 3.5) AS band_a,
       count(*) FILTER (gpa >= 3.0 AND gpa < 3.5) AS band_b,
       count(*) FILTER (gpa >= 2.0 AND gpa < 3.0) AS band_c,
       count(*) FILTER (gpa < 2.0) AS band_f,
       round(1000 * band_a / nullif(total, 0)) / 10 AS honor_pct,
       sum(CASE WHEN gpa >= 3.7 THEN 500 WHEN gpa >= 3.0 THEN 300 WHEN gpa >= 2.0 THEN 100 ELSE 0 END)::BIGINT
           AS total_scholarship
FROM department LEFT JOIN student USING (dept_id)
GROUP BY dept_id, dept_name
