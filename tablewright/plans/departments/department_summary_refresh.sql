WITH latest AS (
    SELECT student_id, seq, gpa
    FROM student_change
    WHERE op = 'UPDATE'
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY seq DESC) = 1
), versions AS (
    SELECT 1::BIGINT AS version, dept_id, gpa FROM student
    UNION ALL
    SELECT 2, dept_id, if(seq IS NULL, student.gpa, latest.gpa) FROM student LEFT JOIN latest USING (student_id)
)
SELECT version, dept_id, dept_name, count(*) AS student_count,
       round(sum(gpa * 100) / count(gpa)) / 100 AS avg_gpa, max(gpa)::DOUBLE AS max_gpa
FROM versions JOIN department USING (dept_id)
GROUP BY ALL
