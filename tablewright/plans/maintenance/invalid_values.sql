WITH verdicts(table_name, row_id, holds) AS (
    SELECT 'course', course_id, MAP {'credits BETWEEN 1 AND 6': credits BETWEEN 1 AND 6} FROM course
    UNION ALL
    SELECT 'student', student_id,
           MAP {'first_name IS NOT NULL': first_name IS NOT NULL, 'last_name IS NOT NULL': last_name IS NOT NULL,
                'email IS NOT NULL': email IS NOT NULL, 'gpa BETWEEN 0 AND 4': gpa BETWEEN 0 AND 4}
    FROM student
    UNION ALL
    SELECT 'employee', emp_id,
           MAP {'first_name IS NOT NULL': first_name IS NOT NULL, 'last_name IS NOT NULL': last_name IS NOT NULL}
    FROM employee
    UNION ALL
    SELECT 'enrollment', enrollment_id,
           MAP {'semester IS NOT NULL': semester IS NOT NULL,
                $$grade IN ('A', 'B', 'C', 'D', 'F')$$: grade IN ('A', 'B', 'C', 'D', 'F')}
    FROM enrollment
    UNION ALL
    SELECT 'shop_customer', customer_id,
           MAP {'first_name IS NOT NULL': first_name IS NOT NULL, 'last_name IS NOT NULL': last_name IS NOT NULL,
                'email IS NOT NULL': email IS NOT NULL}
    FROM shop_customer
    UNION ALL
    SELECT 'shop_product', product_id,
           MAP {'product_name IS NOT NULL': product_name IS NOT NULL, 'price_cents > 0': price_cents > 0,
                'price_cents IS NOT NULL': price_cents IS NOT NULL, 'stock_qty >= 0': stock_qty >= 0}
    FROM shop_product
    UNION ALL
    SELECT 'shop_order', order_id,
           MAP {'customer_id IS NOT NULL': customer_id IS NOT NULL,
                $$status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')$$:
                    status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')}
    FROM shop_order
    UNION ALL
    SELECT 'order_item', item_id,
           MAP {'quantity IS NOT NULL': quantity IS NOT NULL, 'unit_price IS NOT NULL': unit_price IS NOT NULL,
                'quantity > 0': quantity > 0}
    FROM order_item
)
SELECT DISTINCT table_name, row_id, verdict.key AS rule
FROM (SELECT table_name, row_id, unnest(map_entries(holds)) AS verdict FROM verdicts)
WHERE NOT verdict.value
