-- include: _snowflake
-- include: _settlement
done AS (SELECT 1)
SELECT restaurant_key, restaurant_name, settlement_date,
  orders_count, orders_total_sum, orders_bonus_payment_sum, orders_bonus_granted_sum, order_processing_fee, restaurant_reward_sum
FROM daily_ok
