WITH arrays AS (
    SELECT product_id, json_extract(if(json_valid(tags), tags, NULL), '$[*]') AS elements FROM shop_product
), expanded AS (
    SELECT product_id, unnest(range(len(elements))) AS tag_index, unnest(elements) AS element FROM arrays
), tagged AS (
    SELECT product_id, tag_index, if(json_type(element) = 'VARCHAR', element ->> '$', NULL) AS tag FROM expanded
)
SELECT *, count(*) OVER own AS tag_count, count(*) FILTER (tag = 'gaming') OVER own > 0 AS has_gaming,
       count(*) FILTER (tag = 'rgb') OVER own > 0 AS has_rgb
FROM tagged
WINDOW own AS (PARTITION BY product_id)
