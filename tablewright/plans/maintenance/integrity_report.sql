WITH flags AS (
    SELECT 'student' AS table_name, first_name IS NULL OR last_name IS NULL OR email IS NULL AS is_incomplete,
           gpa NOT BETWEEN 0 AND 4 AS is_invalid,
           email IS NOT NULL AND row_number() OVER (PARTITION BY email) > 1 AS is_duplicate,
           dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM department) AS is_orphan
    FROM student
    UNION ALL
    SELECT 'enrollment', semester IS NULL, grade NOT IN ('A', 'B', 'C', 'D', 'F'),
           semester IS NOT NULL AND row_number() OVER (PARTITION BY student_id, course_id, semester) > 1,
           student_id NOT IN (SELECT student_id FROM student) OR course_id NOT IN (SELECT course_id FROM course)
    FROM enrollment
    UNION ALL
    SELECT 'shop_order', customer_id IS NULL,
           status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled'),
           row_number() OVER (PARTITION BY order_id) > 1,
           customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customer)
    FROM shop_order
    UNION ALL
    SELECT 'order_item', quantity IS NULL OR unit_price IS NULL, quantity <= 0,
           row_number() OVER (PARTITION BY item_id) > 1,
           order_id NOT IN (SELECT order_id FROM shop_order) OR product_id NOT IN (SELECT product_id FROM shop_product)
    FROM order_item
)
SELECT table_name, count(is_incomplete) AS row_count, count(*) FILTER (is_incomplete) AS null_rows,
       count(*) FILTER (is_invalid) AS check_rows, count(*) FILTER (is_duplicate) AS duplicate_rows,
       count(*) FILTER (is_orphan) AS orphan_rows, null_rows + check_rows + duplicate_rows + orphan_rows = 0 AS is_ok
FROM (VALUES ('student'), ('enrollment'), ('shop_order'), ('order_item')) listed(table_name)
LEFT JOIN flags USING (table_name)
GROUP BY table_name
