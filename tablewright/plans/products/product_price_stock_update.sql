SELECT product_id, category, if(category = 'Laptop', trunc(price_cents * 1.10)::BIGINT, price_cents) AS price_cents,
       if(category = 'Mouse' AND stock_qty >= 5, stock_qty - 5, stock_qty) AS stock_qty,
       stock_qty IS DISTINCT FROM 0 AS is_active, coalesce(category = 'Mouse' AND stock_qty < 5, false) AS stock_refused
FROM shop_product
