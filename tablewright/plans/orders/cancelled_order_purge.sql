SELECT * FROM order_item WHERE order_id NOT IN (SELECT order_id FROM shop_order WHERE status = 'cancelled')
