SELECT worker.emp_id, worker.job_title,
       if(boss.emp_id IS NULL, '(Top Level)', boss.first_name || ' ' || boss.last_name) AS manager_name,
       (SELECT count(*) FROM employee below WHERE below.manager_id = worker.emp_id) AS direct_reports,
       coalesce(worker.salary > boss.salary, false) AS out_earns_manager,
       if(worker.salary > boss.salary, worker.salary - boss.salary, NULL)::DOUBLE AS salary_diff
FROM employee worker LEFT JOIN employee boss ON boss.emp_id = worker.manager_id
