-- include: _own_documents
order_places AS (
-- include: _snowflake
sums AS (SELECT order_id, sum(total_sum) AS total, sum(bonus_payment) AS bonus FROM facts GROUP BY order_id)
SELECT o.order_key, o.order_status, l.restaurant_key, CAST(year(l.ts) AS INT) AS year, CAST(month(l.ts) AS INT) AS month, s.total, s.bonus
FROM orders o JOIN orders_l l ON l.order_key = o.order_key LEFT JOIN sums s ON s.order_id = o.id
),
pay AS (
-- include: _stored_deliveries
-- include: _courier_ledger_parts
priced_all AS (SELECT * FROM orders_couriers)
SELECT * FROM priced_all
),
parts AS (
  SELECT restaurant_key, year, month, total, bonus, 0 AS tips, 0 AS reward FROM order_places WHERE order_status = 'CLOSED' AND total IS NOT NULL
  UNION ALL
  SELECT o.restaurant_key, p.settlement_year, p.settlement_month, 0, 0, coalesce(p.courier_tips_sum, 0), coalesce(p.courier_reward_sum, 0)
  FROM pay p LEFT JOIN order_places o ON o.order_key = p.order_id
)
SELECT restaurant_key, year, month, sum(total) AS orders_total, round(sum(total) * 0.75 - sum(bonus), 5) AS restaurant_reward,
  sum(tips) AS courier_tips, sum(reward) AS courier_reward, round(sum(total) * 0.25 + sum(tips) - sum(reward), 5) AS platform_result
FROM parts GROUP BY ALL
