-- include: _snowflake
-- include: _settlement
monthly AS (
  SELECT restaurant_id, restaurant_name, CAST(year AS INT) AS settlement_year, CAST(month AS INT) AS settlement_month,
    CAST(sum(count) AS INT) AS orders_count,
    CAST(round(sum(total_sum), 2) AS DECIMAL(14, 2)) AS orders_total_sum,
    CAST(round(sum(bonus_payment), 2) AS DECIMAL(14, 2)) AS orders_bonus_payment_sum,
    CAST(round(sum(bonus_grant), 2) AS DECIMAL(14, 2)) AS orders_bonus_granted_sum,
    CAST(round(sum(total_sum) * 0.25, 2) AS DECIMAL(14, 2)) AS order_processing_fee,
    CAST(round(sum(total_sum) - sum(total_sum) * 0.25 - sum(bonus_payment), 2) AS DECIMAL(14, 2)) AS restaurant_reward_sum
  FROM settle GROUP BY restaurant_id, restaurant_name, year, month
)
SELECT * FROM monthly
WHERE settlement_year >= 2022 AND orders_count >= 0 AND orders_total_sum >= 0 AND orders_bonus_payment_sum >= 0
  AND orders_bonus_granted_sum >= 0 AND order_processing_fee >= 0 AND restaurant_reward_sum >= 0
