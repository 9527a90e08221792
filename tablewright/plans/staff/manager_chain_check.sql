WITH RECURSIVE above AS (
    SELECT emp_id, manager_id AS boss FROM employee
    UNION
    SELECT above.emp_id, manager_id FROM above JOIN employee ON employee.emp_id = boss
), marked AS (
    SELECT *, boss NOT IN (SELECT emp_id FROM employee) AS is_missing,
           boss IN (SELECT emp_id FROM above WHERE emp_id = boss) AS is_circling
    FROM above
)
SELECT emp_id,
       CASE WHEN bool_or(is_missing) THEN 'orphaned' WHEN bool_or(emp_id = boss) THEN 'in_cycle' ELSE 'under_cycle' END
           AS problem,
       min(boss) FILTER (is_missing OR is_circling) AS cause_id
FROM marked
GROUP BY emp_id
HAVING count(boss) = count(*)
