WITH links(table_name, row_id, column_name, parent_table, missing_id) AS (
    SELECT 'student', student_id, 'dept_id', 'department', dept_id FROM student
    UNION SELECT 'course', course_id, 'dept_id', 'department', dept_id FROM course
    UNION SELECT 'employee', emp_id, 'dept_id', 'department', dept_id FROM employee
    UNION SELECT 'employee', emp_id, 'manager_id', 'employee', manager_id FROM employee
    UNION SELECT 'enrollment', enrollment_id, 'student_id', 'student', student_id FROM enrollment
    UNION SELECT 'enrollment', enrollment_id, 'course_id', 'course', course_id FROM enrollment
    UNION SELECT 'shop_order', order_id, 'customer_id', 'shop_customer', customer_id FROM shop_order
    UNION SELECT 'order_item', item_id, 'order_id', 'shop_order', order_id FROM order_item
    UNION SELECT 'order_item', item_id, 'product_id', 'shop_product', product_id FROM order_item
), parents(parent_table, missing_id) AS (
    SELECT 'department', dept_id FROM department
    UNION ALL SELECT 'employee', emp_id FROM employee
    UNION ALL SELECT 'student', student_id FROM student
    UNION ALL SELECT 'course', course_id FROM course
    UNION ALL SELECT 'shop_customer', customer_id FROM shop_customer
    UNION ALL SELECT 'shop_order', order_id FROM shop_order
    UNION ALL SELECT 'shop_product', product_id FROM shop_product
)
SELECT * FROM links ANTI JOIN parents USING (parent_table, missing_id) WHERE missing_id IS NOT NULL
