WITH sales AS (
    SELECT product_id, month(order_date) AS month, quantity * unit_price AS cents
    FROM (SELECT DISTINCT * FROM order_item) JOIN shop_order USING (order_id)
    WHERE cents IS NOT NULL AND order_date IS NOT NULL
)
SELECT product_id, sum(if(month = 1, cents, 0))::BIGINT AS jan_cents, sum(if(month = 2, cents, 0))::BIGINT AS feb_cents,
       sum(if(month = 3, cents, 0))::BIGINT AS mar_cents, sum(cents)::BIGINT AS total_cents,
       round(10 * sum(cents) / count(*)) / 10 AS avg_cents
FROM sales
GROUP BY product_id
