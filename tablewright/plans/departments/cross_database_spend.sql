WITH matches AS (
    SELECT dept_id, student_id, customer_id
    FROM student s JOIN shop_customer c
      ON translate(s.email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       = translate(c.email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
), people AS (
    SELECT dept_id, count(DISTINCT student_id) AS students, count(DISTINCT customer_id) AS customers
    FROM matches
    GROUP BY dept_id
), bought AS (
    SELECT dept_id, count(*) AS placed, sum(total_cents) AS cents
    FROM (SELECT DISTINCT dept_id, customer_id FROM matches) JOIN shop_order USING (customer_id)
    GROUP BY dept_id
)
SELECT dept_id, dept_name, coalesce(students, 0) AS shopping_students, coalesce(customers, 0) AS customer_count,
       coalesce(placed, 0) AS order_count, coalesce(cents, 0)::BIGINT AS spend_cents
FROM department LEFT JOIN people USING (dept_id) LEFT JOIN bought USING (dept_id)
