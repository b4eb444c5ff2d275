-- include: _snowflake
-- include: _settlement
done AS (SELECT 1)
SELECT restaurant_id, settlement_date, restaurant_reward_sum,
  list_filter([
    CASE WHEN NOT (settlement_date > DATE '2022-01-01' AND settlement_date < DATE '2050-01-01') THEN 'date' END,
    CASE WHEN orders_count < 0 THEN 'orders_count' END,
    CASE WHEN orders_total_sum < 0 THEN 'orders_total_sum' END,
    CASE WHEN orders_bonus_payment_sum < 0 THEN 'orders_bonus_payment_sum' END,
    CASE WHEN orders_bonus_granted_sum < 0 THEN 'orders_bonus_granted_sum' END,
    CASE WHEN order_processing_fee < 0 THEN 'order_processing_fee' END,
    CASE WHEN restaurant_reward_sum < 0 THEN 'reward' END], lambda x: x IS NOT NULL) AS rules
FROM daily
WHERE NOT (settlement_date > DATE '2022-01-01' AND settlement_date < DATE '2050-01-01')
  OR orders_count < 0 OR orders_total_sum < 0 OR orders_bonus_payment_sum < 0
  OR orders_bonus_granted_sum < 0 OR order_processing_fee < 0 OR restaurant_reward_sum < 0
