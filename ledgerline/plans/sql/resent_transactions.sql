-- Events of one order are copies here if the order, the account and every line agree, number by number.
-- include: _own_documents
sent AS (
-- include: _snowflake
content AS (
  SELECT event_id, order_id, sum(total_sum) AS total, sum(bonus_payment) AS bonus,
    list((SELECT p.product_id FROM products p WHERE p.id = f.product_id) || '/' || f.count || '/' || f.price || '/' || f.total_sum || '/' || f.bonus_payment || '/' || f.bonus_grant ORDER BY line_no) AS lines
  FROM facts f GROUP BY event_id, order_id
)
SELECT c.*, o.order_key, l.restaurant_key, CAST(l.ts AS DATE) AS day, json_extract_string(e.event_value, '$.user_id') AS account
FROM content c JOIN orders o ON o.id = c.order_id JOIN orders_l l ON l.order_key = o.order_key JOIN events_v e ON e.event_id = c.event_id
WHERE o.order_status = 'CLOSED'
),
groups AS (
  SELECT min(event_id) AS first_event_id, order_key, restaurant_key, day, count(*) - 1 AS repeats,
    sum(total) - arg_min(total, event_id) AS total, sum(bonus) - arg_min(bonus, event_id) AS bonus
  FROM sent GROUP BY order_key, restaurant_key, day, account, lines HAVING count(*) > 1
)
SELECT first_event_id, order_key, restaurant_key, day AS settlement_date, repeats, total AS extra_total, CAST(round(total * 0.75 - bonus, 5) AS DECIMAL(19, 5)) AS extra_reward
FROM groups
