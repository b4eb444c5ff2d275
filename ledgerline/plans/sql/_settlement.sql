settle AS (
  SELECT r.id AS restaurant_id, r.restaurant_id AS restaurant_key, r.restaurant_name, t.date AS settlement_date,
    t.year, t.month, o.id AS order_sid, f.count, f.total_sum, f.bonus_payment, f.bonus_grant
  FROM facts f
  JOIN orders o ON o.id = f.order_id AND o.order_status = 'CLOSED'
  JOIN timestamps t ON t.id = o.timestamp_id
  JOIN restaurants r ON r.id = o.restaurant_id
),
daily AS (
  SELECT restaurant_id, restaurant_key, restaurant_name, settlement_date,
    CAST(sum(count) AS INT) AS orders_count,
    CAST(count(DISTINCT order_sid) AS INT) AS distinct_orders,
    CAST(round(sum(total_sum), 2) AS DECIMAL(14, 2)) AS orders_total_sum,
    CAST(round(sum(bonus_payment), 2) AS DECIMAL(14, 2)) AS orders_bonus_payment_sum,
    CAST(round(sum(bonus_grant), 2) AS DECIMAL(14, 2)) AS orders_bonus_granted_sum,
    CAST(round(sum(total_sum) * 0.25, 2) AS DECIMAL(14, 2)) AS order_processing_fee,
    CAST(round(sum(total_sum) - sum(total_sum) * 0.25 - sum(bonus_payment), 2) AS DECIMAL(14, 2)) AS restaurant_reward_sum
  FROM settle GROUP BY ALL
),
daily_ok AS (
  SELECT * FROM daily
  WHERE settlement_date > DATE '2022-01-01' AND settlement_date < DATE '2050-01-01'
    AND orders_count >= 0 AND orders_total_sum >= 0 AND orders_bonus_payment_sum >= 0
    AND orders_bonus_granted_sum >= 0 AND order_processing_fee >= 0 AND restaurant_reward_sum >= 0
),
