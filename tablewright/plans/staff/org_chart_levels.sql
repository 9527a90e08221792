WITH RECURSIVE chart AS (
    SELECT emp_id, emp_id AS root_id, 0::BIGINT AS level FROM employee WHERE manager_id IS NULL
    UNION ALL
    SELECT employee.emp_id, root_id, level + 1 FROM chart JOIN employee ON manager_id = chart.emp_id
)
SELECT emp_id, root_id, level, repeat('  ', level) || first_name || ' ' || last_name AS indented_name, job_title
FROM chart JOIN employee USING (emp_id)
