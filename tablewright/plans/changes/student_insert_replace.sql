WITH batch AS (
    SELECT DISTINCT student_id, first_name, last_name, email, gpa::DOUBLE AS gpa, dept_id, seq AS source_seq
    FROM student_change
    WHERE op = 'INSERT' AND student_id IS NOT NULL AND email IS NOT NULL
), candidate AS (
    FROM batch UNION ALL SELECT student_id, first_name, last_name, email, gpa, dept_id, NULL FROM student
)
FROM candidate
WHERE NOT EXISTS (FROM batch WHERE batch.student_id = candidate.student_id
                               AND coalesce(batch.source_seq > candidate.source_seq, true))
  AND NOT EXISTS (FROM batch WHERE batch.email = candidate.email
                               AND coalesce(batch.source_seq > candidate.source_seq, true))
