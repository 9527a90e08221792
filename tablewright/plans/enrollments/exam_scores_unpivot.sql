WITH scores AS (
    SELECT enrollment_id, unnest(['Midterm', 'Final Exam', 'Project']) AS assessment, student_id,
           unnest([midterm, final_exam, project]) AS score
    FROM enrollment
)
SELECT *, avg(score) OVER own AS avg_score, min(score) OVER own AS min_score, max(score) OVER own AS max_score
FROM scores
WINDOW own AS (PARTITION BY student_id)
