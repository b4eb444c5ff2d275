-- include: _snowflake
-- include: _settlement
done AS (SELECT 1)
SELECT row_number() OVER (ORDER BY restaurant_id, settlement_date) AS id, restaurant_id, restaurant_name, settlement_date,
  orders_count, orders_total_sum, orders_bonus_payment_sum, orders_bonus_granted_sum, order_processing_fee, restaurant_reward_sum
FROM daily_ok
