WITH subtotals AS (
    SELECT order_id, sum(quantity * unit_price)::BIGINT AS subtotal_cents,
           if(subtotal_cents >= 50000, 20, if(subtotal_cents >= 20000, 10, if(subtotal_cents >= 10000, 5, 0))) AS off
    FROM (SELECT DISTINCT * FROM order_item)
    GROUP BY order_id
)
SELECT order_id, first_name || ' ' || last_name AS customer, subtotal_cents, off / 100 AS discount_rate,
       round(subtotal_cents * off * 0.01)::BIGINT AS discount_cents,
       round(subtotal_cents * (100 - off) * 0.01)::BIGINT AS final_cents
FROM shop_order JOIN shop_customer USING (customer_id) JOIN subtotals USING (order_id)
