WITH expanded AS (
    SELECT product_id, unnest(json_extract(if(json_valid(tags), tags, NULL), '$[*]')) AS element FROM shop_product
)
SELECT element ->> '$' AS tag, count(*) AS occurrences, count(DISTINCT product_id) AS product_count
FROM expanded
WHERE json_type(element) = 'VARCHAR'
GROUP BY tag
