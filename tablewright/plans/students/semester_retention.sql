WITH fall AS (SELECT student_id FROM enrollment WHERE semester = '2024-Fall'),
     spring AS (SELECT student_id FROM enrollment WHERE semester = '2025-Spring'),
     cohorts AS (
         SELECT student_id, 'both' AS cohort FROM (FROM fall INTERSECT FROM spring)
         UNION ALL SELECT student_id, 'fall_only' FROM (FROM fall EXCEPT FROM spring)
         UNION ALL SELECT student_id, 'spring_only' FROM (FROM spring EXCEPT FROM fall)
     )
SELECT student_id, dept_id, cohort FROM student JOIN cohorts USING (student_id)
