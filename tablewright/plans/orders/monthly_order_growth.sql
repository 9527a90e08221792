WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)) AS start
    FROM shop_order
), months AS (
    SELECT start, count(order_id) AS order_count, coalesce(sum(total_cents), 0)::BIGINT AS cents
    FROM calendar LEFT JOIN shop_order ON date_trunc('month', order_date) = start
    GROUP BY start
)
SELECT strftime(this.start, '%Y-%m') AS order_month, this.order_count, this.cents AS revenue_cents,
       (sum(this.cents) OVER (ORDER BY this.start))::BIGINT AS running_cents,
       this.cents - month_ago.cents AS change_on_month, this.cents - year_ago.cents AS change_on_year
FROM months this
LEFT JOIN months month_ago ON month_ago.start = this.start - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.start = this.start - INTERVAL 1 YEAR
