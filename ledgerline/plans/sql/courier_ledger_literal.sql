-- include: _stored_deliveries
-- include: _courier_ledger_parts
pairs AS (
  SELECT oc.*, c.courier_name, r.rate_avg
  FROM orders_couriers oc
  LEFT JOIN couriers c ON c.courier_id = oc.courier_id
  LEFT JOIN rates r ON r.courier_id = oc.courier_id
),
sums AS (
  SELECT courier_id, courier_name, settlement_year, settlement_month, rate_avg,
    count(order_id) AS orders_count, sum(order_sum) AS total,
    sum(courier_order_sum) AS pay, sum(courier_tips_sum) AS tips, sum(courier_reward_sum) AS reward
  FROM pairs GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY courier_id NULLS FIRST, settlement_year, settlement_month, courier_name NULLS FIRST, rate_avg NULLS FIRST) AS id,
  courier_id, courier_name, settlement_year, settlement_month,
  CAST(orders_count AS INT) AS orders_count, CAST(total AS DECIMAL(19, 5)) AS orders_total_sum,
  rate_avg, CAST(round(total * 0.25, 5) AS DECIMAL(19, 5)) AS order_processing_fee,
  CAST(pay AS DECIMAL(19, 5)) AS couriers_order_sum, CAST(tips AS DECIMAL(19, 5)) AS couriers_tips_sum,
  CAST(reward AS DECIMAL(19, 5)) AS couriers_reward_sum
FROM sums
