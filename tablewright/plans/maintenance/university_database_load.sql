WITH courses AS (
    SELECT course_id AS id,
           CASE WHEN credits NOT BETWEEN 1 AND 6 THEN 'check'
                WHEN dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM department)
                    THEN 'foreign_key' END AS broken
    FROM course
), checked_students AS (
    SELECT student_id AS id, email,
           CASE WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL THEN 'not_null'
                WHEN gpa NOT BETWEEN 0 AND 4 THEN 'check'
                WHEN dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM department)
                    THEN 'foreign_key' END AS flaw
    FROM student
), students AS (
    SELECT id, coalesce(flaw, if(id > min(id) OVER (PARTITION BY flaw, email), 'unique', NULL)) AS broken
    FROM checked_students
), employees AS (
    SELECT emp_id AS id,
           CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'not_null'
                WHEN dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM department)
                    THEN 'foreign_key' END AS broken
    FROM employee
), checked_enrollments AS (
    SELECT enrollment_id AS id, student_id, course_id, semester,
           CASE WHEN semester IS NULL THEN 'not_null'
                WHEN grade NOT IN ('A', 'B', 'C', 'D', 'F') THEN 'check'
                WHEN student_id NOT IN (SELECT id FROM students WHERE broken IS NULL)
                  OR course_id NOT IN (SELECT id FROM courses WHERE broken IS NULL) THEN 'foreign_key' END AS flaw
    FROM enrollment
), enrollments AS (
    SELECT id, coalesce(flaw, if(id > min(id) OVER same_key, 'unique', NULL)) AS broken
    FROM checked_enrollments
    WINDOW same_key AS (PARTITION BY flaw, student_id, course_id, semester)
), judged AS (
    SELECT 'course' AS table_name, * FROM courses
    UNION ALL SELECT 'department', dept_id, NULL FROM department
    UNION ALL SELECT 'student', * FROM students
    UNION ALL SELECT 'employee', * FROM employees
    UNION ALL SELECT 'enrollment', * FROM enrollments
)
SELECT table_name, coalesce(broken, 'loaded') AS outcome, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM judged
GROUP BY ALL
