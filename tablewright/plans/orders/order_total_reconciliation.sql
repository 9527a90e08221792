WITH summed AS (
    SELECT order_id, total_cents, count(item_id) AS line_count,
           coalesce(sum(quantity * unit_price), 0)::BIGINT AS lines_cents
    FROM shop_order LEFT JOIN (SELECT DISTINCT * FROM order_item) USING (order_id)
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN total_cents IS NULL THEN 'no_total'
            WHEN total_cents <> lines_cents THEN 'mismatch' END AS problem,
       total_cents, line_count, lines_cents, abs(total_cents - lines_cents) AS gap_cents
FROM summed
WHERE problem IS NOT NULL
