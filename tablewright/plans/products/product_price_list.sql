SELECT product_id,
       translate(product_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS upper_name,
       translate(product_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_name,
       length(product_name) AS name_length,
       if(price_cents >= 8000, 'Premium', if(price_cents >= 3000, 'Standard', 'Budget')) AS tier,
       if(stock_qty < 50, 'Low Stock!', 'OK') AS stock_status, price_cents % 100 AS odd_cents,
       name || repeat(' ', 20 - length(name)) || ' $' || repeat(' ', 8 - length(price)) || price
           || '  Qty: ' || coalesce(stock_qty, 0) AS price_line
FROM (SELECT *, coalesce(product_name, '') AS name, (coalesce(price_cents, 0) * 0.01)::VARCHAR AS price
      FROM shop_product)
