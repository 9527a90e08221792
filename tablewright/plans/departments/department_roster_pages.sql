WITH paged AS (
    SELECT dept_id, dept_name, first_name,
           (row_number() OVER (PARTITION BY dept_id ORDER BY first_name) + 99) // 100 AS page
    FROM student JOIN department USING (dept_id)
    WHERE first_name IS NOT NULL
)
SELECT dept_id, dept_name, page, count(*) AS name_count,
       string_agg(first_name, ', ' ORDER BY first_name) AS student_list
FROM paged
GROUP BY ALL
