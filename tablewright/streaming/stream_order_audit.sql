SELECT order_id AS record_id, 'orders' AS table_name, 'INSERT' AS action,
       format('customer={}, date={}', customer_id, coalesce(strftime(order_date, '%Y-%m-%d %H:%M:%S'), 'NULL'))
           AS new_values
FROM shop_order
WHERE customer_id IS NOT NULL
