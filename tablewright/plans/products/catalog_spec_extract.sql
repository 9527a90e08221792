WITH fields AS (
    SELECT product_id,
           if(json_type(doc, '$.brand') = 'VARCHAR', doc ->> '$.brand', NULL) AS brand,
           if(json_type(doc, '$.chip') = 'VARCHAR', doc ->> '$.chip', NULL) AS chip,
           try_cast(json_extract(doc, '$.ram')::VARCHAR AS DOUBLE) AS ram_gb,
           try_cast(json_extract(doc, '$.storage')::VARCHAR AS DOUBLE) AS storage_gb,
           try_cast(json_extract(doc, '$.screen')::VARCHAR AS DOUBLE) AS screen,
           if(json_type(doc, '$."5g"') = 'BOOLEAN', (doc ->> '$."5g"') = 'true', NULL) AS is_5g,
           category, price_cents
    FROM (SELECT *, if(json_valid(specs), specs, NULL) AS doc FROM shop_product)
)
SELECT * EXCLUDE (category, price_cents), coalesce(category = 'Laptop' AND ram_gb >= 16, false) AS high_ram_laptop,
       round(price_cents * 1000000 / nullif(round(storage_gb * 1000000), 0)) / 100 AS price_per_gb
FROM fields
