WITH marked AS (
    SELECT *, coalesce(enroll_date < DATE '2025-01-01', false) AS is_stored FROM enrollment
), paired AS (
    SELECT *, min(enrollment_id) FILTER (is_stored) OVER pair AS first_stored,
           min(enrollment_id) FILTER (NOT is_stored) OVER pair AS first_in_batch
    FROM marked
    WINDOW pair AS (PARTITION BY student_id, course_id)
)
SELECT enrollment_id, student_id, course_id,
       CASE WHEN first_stored IS NOT NULL THEN 'already_enrolled'
            WHEN first_in_batch < enrollment_id THEN 'repeated_in_batch' ELSE 'accepted' END AS outcome,
       coalesce(first_stored, nullif(first_in_batch, enrollment_id)) AS clashes_with
FROM paired
WHERE NOT is_stored
