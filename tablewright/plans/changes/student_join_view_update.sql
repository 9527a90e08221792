WITH reached AS (
    SELECT student_id, count(DISTINCT seq) AS update_count, last(change.first_name ORDER BY seq) AS new_first,
           last(change.last_name ORDER BY seq) AS new_last, last(change.gpa ORDER BY seq) AS new_gpa
    FROM student JOIN department USING (dept_id) JOIN student_change change USING (student_id)
    WHERE op = 'UPDATE'
    GROUP BY student_id
)
SELECT student_id, first_name, last_name, email, gpa::DOUBLE AS gpa, dept_id, 0 AS update_count,
       NULL::TIMESTAMP AS updated_at
FROM student ANTI JOIN reached USING (student_id)
UNION ALL
SELECT student_id, new_first, new_last, email, new_gpa, dept_id, update_count, TIMESTAMP '2026-01-01 00:00:00'
FROM student JOIN reached USING (student_id)
