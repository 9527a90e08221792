WITH neighbours AS (
    SELECT *, lag(total_cents) OVER in_time AS prev_amount, lag(order_date) OVER in_time AS prev_date,
           lead(total_cents) OVER in_time AS next_amount, lag(order_date, 365) OVER in_time AS date_365_back,
           lag(total_cents, 365) OVER in_time AS amount_365_back
    FROM shop_order
    WINDOW in_time AS (ORDER BY order_date NULLS FIRST, order_id)
)
SELECT order_id, total_cents, prev_amount, total_cents - prev_amount AS change_from_prev,
       if(total_cents > prev_amount, 'Up', if(total_cents < prev_amount, 'Down', 'Same')) AS trend,
       (epoch_us(order_date) - epoch_us(prev_date)) / 86400000000 AS days_between,
       next_amount, next_amount - total_cents AS change_to_next, date_365_back, amount_365_back
FROM neighbours
