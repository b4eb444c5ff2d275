-- include: _snowflake
done AS (SELECT 1)
SELECT o.order_key, o.restaurant_key, o.user_key,
  concat_ws(',', CASE WHEN r.id IS NULL THEN 'restaurant' END, CASE WHEN u.id IS NULL THEN 'user' END) AS missing
FROM orders_l o
LEFT JOIN restaurant_ids r ON r.restaurant_id = o.restaurant_key
LEFT JOIN user_ids u ON u.user_id = o.user_key
WHERE r.id IS NULL OR u.id IS NULL
