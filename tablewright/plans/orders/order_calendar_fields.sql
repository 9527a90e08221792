SELECT order_id, order_date::DATE AS order_day, strftime(order_date, '%H:%M:%S') AS order_time,
       strftime(order_date, '%Y-%m') AS order_month, dayofweek(order_date) AS weekday,
       date_trunc('month', order_date)::DATE AS month_start, order_date::DATE + 7 AS next_week,
       (date_trunc('month', order_date) - INTERVAL 1 MONTH)::DATE + (day(order_date) - 1)::INTEGER AS last_month,
       (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(order_date)) // 86400000000 AS days_ago,
       if(status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled'),
          upper(status[1]) || status[2:], NULL) AS display_status
FROM shop_order
