WITH fields AS (
    SELECT *, if(json_type(doc, '$.brand') = 'VARCHAR', doc ->> '$.brand', NULL)[2] IN ('r', 'R') AS is_match
    FROM (SELECT *, if(json_valid(specs), specs, NULL) AS doc FROM shop_product)
), hits AS (
    SELECT if(is_match, 'brand_matches', 'other_brands') AS search_name, * FROM fields WHERE is_match IS NOT NULL
    UNION ALL SELECT 'has_5g', * FROM fields WHERE json_extract(doc, '$."5g"')::VARCHAR = 'true'
    UNION ALL SELECT 'high_ram', * FROM fields WHERE try_cast(json_extract(doc, '$.ram')::VARCHAR AS DOUBLE) >= 16
)
SELECT search_name, product_id, product_name, category, price_cents FROM hits
