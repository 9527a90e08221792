WITH remaining AS (
    SELECT *, coalesce(semester = '2025-Summer' AND (grade IS NULL OR grade = 'I'), false) AS is_failed,
           enrollment_id = min(enrollment_id) OVER () AS is_regraded
    FROM enrollment
    WHERE NOT coalesce(semester = '2025-Fall' AND grade = 'W', false)
)
SELECT enrollment_id, student_id, course_id, semester, enroll_date, if(is_failed, 'F', grade) AS grade,
       midterm, final_exam, if(is_regraded, project + 5, project) AS project,
       (CASE WHEN is_regraded THEN 3 WHEN is_failed THEN 1 ELSE 0 END)::BIGINT AS changed_in
FROM remaining
