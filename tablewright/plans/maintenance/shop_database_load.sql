WITH customers AS (
    SELECT customer_id AS id,
           CASE WHEN is_incomplete THEN 'not_null'
                WHEN customer_id > min(customer_id) OVER (PARTITION BY is_incomplete, email) THEN 'unique' END AS broken
    FROM (SELECT *, first_name IS NULL OR last_name IS NULL OR email IS NULL AS is_incomplete FROM shop_customer)
), products AS (
    SELECT product_id AS id,
           CASE WHEN product_name IS NULL OR price_cents IS NULL THEN 'not_null'
                WHEN price_cents <= 0 OR stock_qty < 0 THEN 'check' END AS broken
    FROM shop_product
), placed AS (
    SELECT order_id AS id,
           CASE WHEN customer_id IS NULL THEN 'not_null'
                WHEN status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') THEN 'check'
                WHEN customer_id NOT IN (SELECT id FROM customers WHERE broken IS NULL) THEN 'foreign_key' END AS broken
    FROM shop_order
), items AS (
    SELECT DISTINCT item_id AS id,
           CASE WHEN quantity IS NULL OR unit_price IS NULL THEN 'not_null'
                WHEN quantity <= 0 THEN 'check'
                WHEN order_id NOT IN (SELECT id FROM placed WHERE broken IS NULL)
                  OR product_id NOT IN (SELECT id FROM products WHERE broken IS NULL) THEN 'foreign_key' END AS broken
    FROM order_item
), judged AS (
    SELECT 'shop_customer' AS table_name, * FROM customers
    UNION ALL SELECT 'shop_product', * FROM products
    UNION ALL SELECT 'shop_order', * FROM placed
    UNION ALL SELECT 'order_item', * FROM items
)
SELECT table_name, coalesce(broken, 'loaded') AS outcome, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM judged
GROUP BY ALL
