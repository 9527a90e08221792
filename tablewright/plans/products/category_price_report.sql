WITH branded AS (
    SELECT *, if(json_type(doc, '$.brand') = 'VARCHAR', doc ->> '$.brand', NULL) AS brand
    FROM (SELECT *, if(json_valid(specs), specs, NULL) AS doc FROM shop_product)
)
SELECT category, count(*) AS product_count, round(sum(price_cents) / count(price_cents)) / 100 AS avg_price,
       min(price_cents) / 100 AS min_price, max(price_cents) / 100 AS max_price, sum(stock_qty)::BIGINT AS total_stock,
       string_agg(DISTINCT brand, ',' ORDER BY brand) AS brands
FROM branded
GROUP BY category
