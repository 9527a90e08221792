WITH calendar AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE AS order_day
    FROM shop_order
)
SELECT order_day, strftime(order_day, '%a') AS day_name, count(order_id) AS order_count,
       coalesce(sum(total_cents), 0)::BIGINT AS revenue_cents
FROM calendar LEFT JOIN shop_order ON order_date::DATE = order_day
GROUP BY order_day
