WITH monthly AS (
    SELECT product_id, strftime(order_date, '%Y-%m') AS order_month, sum(quantity * unit_price)::BIGINT AS revenue_cents
    FROM (SELECT DISTINCT * FROM order_item) JOIN shop_order USING (order_id)
    WHERE quantity * unit_price IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(revenue_cents) OVER (PARTITION BY product_id ORDER BY order_month))::BIGINT AS cumulative_cents,
       (sum(revenue_cents) OVER (PARTITION BY order_month))::BIGINT AS month_total_cents,
       (sum(revenue_cents) OVER (ORDER BY order_month))::BIGINT AS running_total_cents
FROM monthly
