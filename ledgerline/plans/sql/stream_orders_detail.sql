-- include: _snowflake
done AS (SELECT 1)
SELECT o.order_key, o.order_status, l.restaurant_key, l.user_key, l.ts
FROM orders o JOIN order_ids i ON i.id = o.id
JOIN (SELECT * FROM orders_l QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY order_status, restaurant_key, user_key, ts) = 1) l
  ON l.order_key = o.order_key AND l.order_status = o.order_status
