SELECT year(created_at) AS listed_year, count(*) AS products, count(rating) AS rated,
       count(DISTINCT product_name) AS distinct_names, count(DISTINCT category) AS distinct_categories,
       sum(votes)::BIGINT AS total_votes, round(sum(rating * 100) / count(rating)) / 100 AS avg_rating,
       min(rating)::DOUBLE AS min_rating, max(rating)::DOUBLE AS max_rating,
       (max(rating) - min(rating))::DOUBLE AS rating_spread
FROM shop_product
GROUP BY listed_year
