WITH assigned(product_id, column_name, old_value, new_value) AS (
    SELECT product_id, 'is_active', is_active::VARCHAR, (stock_qty IS DISTINCT FROM 0)::VARCHAR FROM shop_product
    UNION ALL
    SELECT product_id, 'price_cents', price_cents::VARCHAR, trunc(price_cents * 1.10)::BIGINT::VARCHAR
    FROM shop_product
    WHERE category = 'Laptop'
    UNION ALL
    SELECT product_id, 'stock_qty', stock_qty::VARCHAR, (stock_qty - 5)::VARCHAR
    FROM shop_product
    WHERE category = 'Mouse' AND stock_qty >= 5
)
SELECT product_id, 'UPDATE' AS action, column_name, old_value, new_value
FROM assigned
WHERE old_value IS DISTINCT FROM new_value
