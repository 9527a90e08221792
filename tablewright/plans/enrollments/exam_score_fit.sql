WITH scores AS (
    SELECT unnest(['midterm', 'final_exam', 'project']) AS assessment,
           unnest([midterm, final_exam, project]) AS score, gpa::DOUBLE AS gpa
    FROM enrollment JOIN student USING (student_id)
), usable AS (
    FROM scores WHERE score BETWEEN 0 AND 100 AND gpa > 0 AND gpa <= 4
), fitted AS (
    SELECT assessment, regr_slope(score, gpa) AS slope, regr_intercept(score, gpa) AS intercept
    FROM usable
    GROUP BY assessment
    HAVING count(DISTINCT gpa) > 1
)
SELECT assessment, count(score) AS sample_count, slope, intercept,
       sqrt(avg((score - intercept - slope * gpa) ** 2)) AS rmse
FROM (VALUES ('midterm'), ('final_exam'), ('project')) assessments(assessment)
LEFT JOIN usable USING (assessment) LEFT JOIN fitted USING (assessment)
GROUP BY assessment, slope, intercept
