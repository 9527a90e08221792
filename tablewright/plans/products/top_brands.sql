WITH branded AS (
    SELECT *, doc ->> '$.brand' AS brand
    FROM (SELECT *, if(json_valid(specs), specs, NULL) AS doc FROM shop_product)
    WHERE json_type(doc, '$.brand') = 'VARCHAR'
)
SELECT brand, row_number() OVER (ORDER BY count(*) DESC, brand) AS place, count(*) AS products,
       round(sum(price_cents) / count(price_cents)) / 100 AS avg_price,
       string_agg(DISTINCT category, ',' ORDER BY category) AS categories
FROM branded
GROUP BY brand
QUALIFY place <= 5
