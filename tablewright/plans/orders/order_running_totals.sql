SELECT order_id, customer_id, total_cents, (sum(total_cents) OVER in_time)::BIGINT AS running_total,
       (sum(total_cents) OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id))::BIGINT
           AS customer_running_total,
       round(100 * sum(total_cents) OVER recent / count(total_cents) OVER recent) / 100 AS moving_avg_3
FROM shop_order
WINDOW in_time AS (ORDER BY order_date NULLS FIRST, order_id),
       recent AS (ORDER BY order_date NULLS FIRST, order_id ROWS 2 PRECEDING)
