WITH folded AS (
    SELECT *, year(created_at) AS listed,
           translate(product_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM shop_product
), hits AS (
    SELECT 'starts_the' AS search_name, * FROM folded WHERE starts_with(name, 'the')
    UNION ALL SELECT 'ends_ed', * FROM folded WHERE ends_with(name, 'ed')
    UNION ALL SELECT 'contains_night', * FROM folded WHERE contains(name, 'night')
    UNION ALL SELECT 'years_between', * FROM folded WHERE listed BETWEEN 2019 AND 2021
    UNION ALL SELECT 'years_listed', * FROM folded WHERE listed IN (2019, 2021, 2023)
    UNION ALL SELECT 'best_of_2022', * FROM folded WHERE listed = 2022 AND rating > 4.5
    UNION ALL SELECT 'novel_or_2018', * FROM folded WHERE category = 'Novel' OR listed = 2018
    UNION ALL SELECT 'unrated', * FROM folded WHERE rating IS NULL
)
SELECT search_name, product_id, product_name, votes // 100 AS popularity_index FROM hits
