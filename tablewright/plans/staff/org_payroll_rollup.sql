WITH RECURSIVE chart AS (
    SELECT emp_id FROM employee WHERE manager_id IS NULL
    UNION ALL
    SELECT employee.emp_id FROM chart JOIN employee ON manager_id = chart.emp_id
), team AS (
    SELECT emp_id AS head, emp_id, 0::BIGINT AS steps FROM chart
    UNION ALL
    SELECT head, employee.emp_id, steps + 1 FROM team JOIN employee ON manager_id = team.emp_id
)
SELECT head AS emp_id, count(*) AS headcount, coalesce(sum(salary), 0)::DOUBLE AS payroll, max(steps) AS depth_below
FROM team JOIN employee USING (emp_id)
GROUP BY head
