-- include: _snowflake
done AS (SELECT 1)
SELECT f.event_id, f.line_no, o.order_key, p.product_id, p.restaurant_key, f.count, f.price, f.total_sum, f.bonus_payment, f.bonus_grant
FROM facts f JOIN products p ON p.id = f.product_id JOIN orders o ON o.id = f.order_id
