SELECT 'department' AS table_name, count(*) AS row_count FROM department
UNION ALL SELECT 'course', count(*) FROM course
UNION ALL SELECT 'student', count(*) FROM student
UNION ALL SELECT 'employee', count(*) FROM employee
UNION ALL SELECT 'enrollment', count(*) FROM enrollment
UNION ALL SELECT 'shop_customer', count(*) FROM shop_customer
UNION ALL SELECT 'shop_product', count(*) FROM shop_product
UNION ALL SELECT 'shop_order', count(*) FROM shop_order
UNION ALL SELECT 'order_item', count(*) FROM order_item
