-- include: _own_documents
paid AS (
-- include: _snowflake
closed AS (SELECT user_key, CASE WHEN json_type(object_value, '$.payment') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(object_value, '$.payment') AS DECIMAL(19, 5)) END AS payment FROM orders_l WHERE order_status = 'CLOSED')
SELECT user_key, sum(payment) AS payment FROM closed GROUP BY user_key
),
given AS (
  SELECT CAST(json_extract_string(event_value, '$.user_id') AS BIGINT) AS user_id, CAST(json_extract_string(event_value, '$.rank_id') AS BIGINT) AS rank_id
  FROM bonus_events
  WHERE event_type = 'user_rank' AND json_valid(event_value) AND json_type(event_value, '$.user_id') IN ('UBIGINT', 'BIGINT') AND json_type(event_value, '$.rank_id') IN ('UBIGINT', 'BIGINT')
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(event_value, '$.user_id') ORDER BY event_ts DESC, id DESC) = 1
),
accounts AS (
  SELECT u.id AS user_id, u.order_user_id, coalesce(p.payment, 0) AS payment_sum, c.name AS current_rank, c.min_payment_threshold AS current_step
  FROM bonus_users u LEFT JOIN paid p ON p.user_key = u.order_user_id LEFT JOIN given g ON g.user_id = u.id LEFT JOIN bonus_ranks c ON c.id = g.rank_id
),
earned AS (
  SELECT a.*, r.name AS earned_rank, r.min_payment_threshold AS earned_step
  FROM accounts a LEFT JOIN bonus_ranks r ON r.min_payment_threshold <= a.payment_sum
  QUALIFY row_number() OVER (PARTITION BY a.user_id ORDER BY r.min_payment_threshold DESC NULLS LAST, r.id DESC) = 1
)
SELECT user_id, order_user_id, payment_sum, earned_rank, current_rank,
  CASE WHEN earned_step > current_step THEN 'up' WHEN earned_step < current_step THEN 'down' WHEN earned_step = current_step THEN 'same' WHEN earned_step IS NOT NULL THEN 'new' END AS change
FROM earned
