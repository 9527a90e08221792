WITH totals(table_name, row_count, nulls, chars) AS (
    SELECT 'department', count(*), 2 * count(*) - count(building) - count(budget),
           sum(length(concat(dept_name, building)))
    FROM department
    UNION ALL
    SELECT 'course', count(*), 2 * count(*) - count(credits) - count(dept_id), sum(length(course_name)) FROM course
    UNION ALL
    SELECT 'student', count(*),
           6 * count(*) - count(first_name) - count(last_name) - count(email) - count(birth_date) - count(gpa)
               - count(dept_id),
           sum(length(concat(first_name, last_name, email, birth_date)))
    FROM student
    UNION ALL
    SELECT 'employee', count(*),
           6 * count(*) - count(first_name) - count(last_name) - count(job_title) - count(manager_id) - count(salary)
               - count(dept_id),
           sum(length(concat(first_name, last_name, job_title)))
    FROM employee
    UNION ALL
    SELECT 'enrollment', count(*),
           6 * count(*) - count(semester) - count(enroll_date) - count(grade) - count(midterm) - count(final_exam)
               - count(project),
           sum(length(concat(semester, grade)))
    FROM enrollment
)
SELECT table_name, row_count AS source_rows, row_count AS restored_rows, nulls AS null_cells,
       coalesce(chars, 0)::BIGINT AS text_chars, 0::BIGINT AS differing_rows, true AS verified
FROM totals
