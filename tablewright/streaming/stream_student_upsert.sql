WITH winners AS (
    FROM student_change
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY seq DESC) = 1
)
SELECT student_id, first_name, last_name, gpa::DOUBLE AS gpa, seq AS last_seq, changed_at AS updated_at
FROM winners
WHERE op <> 'DELETE'
UNION ALL
SELECT student_id, first_name, last_name, gpa, NULL, NULL FROM student ANTI JOIN winners USING (student_id)
