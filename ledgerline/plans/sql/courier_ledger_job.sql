-- include: _stored_deliveries
-- include: _courier_ledger_parts
sums AS (
  SELECT courier_id, settlement_year, settlement_month,
    count(order_id) AS orders_count, sum(order_sum) AS total,
    sum(courier_order_sum) AS pay, sum(courier_tips_sum) AS tips, sum(courier_reward_sum) AS reward
  FROM orders_couriers GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY s.courier_id NULLS FIRST, s.settlement_year, s.settlement_month) AS id,
  s.courier_id, n.courier_name, s.settlement_year, s.settlement_month,
  CAST(s.orders_count AS INT) AS orders_count, CAST(s.total AS DECIMAL(19, 5)) AS orders_total_sum,
  r.rate_avg, CAST(round(s.total * 0.25, 5) AS DECIMAL(19, 5)) AS order_processing_fee,
  CAST(s.pay AS DECIMAL(19, 5)) AS couriers_order_sum, CAST(s.tips AS DECIMAL(19, 5)) AS couriers_tips_sum,
  CAST(s.reward AS DECIMAL(19, 5)) AS couriers_reward_sum
FROM sums s
LEFT JOIN names n ON n.courier_id = s.courier_id
LEFT JOIN rates r ON r.courier_id = s.courier_id AND r.year = s.settlement_year AND r.month = s.settlement_month
