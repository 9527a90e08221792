WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN gpa NOT BETWEEN 0 AND 4 THEN 'gpa_out_of_range'
                WHEN trim(first_name, ' ') = '' THEN 'empty_first_name'
                WHEN dept_id IS NULL OR dept_id NOT IN (SELECT dept_id FROM department) THEN 'unknown_department'
                WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL THEN 'missing_value'
                ELSE 'accepted' END AS outcome
    FROM student_change
    WHERE op = 'INSERT'
)
SELECT seq, student_id, outcome,
       if(outcome = 'accepted',
          format('name={} {}, dept={}, gpa={}', first_name, last_name, dept_id, coalesce(gpa::VARCHAR, 'NULL')), NULL)
           AS new_values
FROM judged
