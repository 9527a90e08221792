SELECT customer_id, first_name || ' ' || last_name AS customer, count(order_id) AS num_orders,
       sum(total_cents)::BIGINT AS spent_cents,
       row_number() OVER (ORDER BY sum(total_cents) DESC NULLS LAST, customer_id) AS place
FROM shop_customer LEFT JOIN shop_order USING (customer_id)
GROUP BY customer_id, first_name, last_name
