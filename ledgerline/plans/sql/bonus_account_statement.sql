WITH typed AS (
  SELECT id, event_ts, event_type, event_value,
    CASE WHEN json_type(event_value, '$.user_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(event_value, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(event_value, '$.rank_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(event_value, '$.rank_id') AS BIGINT) END AS rank_id,
    CASE WHEN json_type(event_value, '$.balance_change') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(event_value, '$.balance_change') AS DECIMAL(19, 5)) END AS change,
    json_type(event_value, '$.order_id') = 'VARCHAR' AND json_type(event_value, '$.product_payments') = 'ARRAY' AS sale
  FROM bonus_events WHERE json_valid(event_value)
),
events AS (
  SELECT *, date_trunc('month', event_ts) AS m FROM typed
  WHERE user_id IS NOT NULL AND CASE event_type WHEN 'bonus_transaction' THEN sale WHEN 'user_rank' THEN rank_id IS NOT NULL WHEN 'user_balance' THEN change IS NOT NULL END
),
lines AS (SELECT user_id, m, unnest(json_extract(event_value, '$.product_payments[*]')) AS line FROM events WHERE event_type = 'bonus_transaction'),
paid AS (
  SELECT user_id, m, sum(CAST(json_extract_string(line, '$.bonus_payment') AS DECIMAL(19, 5))) AS paid,
    sum(CAST(json_extract_string(line, '$.bonus_grant') AS DECIMAL(19, 5))) AS granted
  FROM lines GROUP BY ALL
),
months AS (
  SELECT user_id, m, count(*) FILTER (event_type = 'bonus_transaction') AS transactions, coalesce(sum(change) FILTER (event_type = 'user_balance'), 0) AS change
  FROM events GROUP BY ALL
)
SELECT a.user_id, CAST(year(a.m) AS INTEGER) AS year, CAST(month(a.m) AS INTEGER) AS month, u.order_user_id, a.transactions,
  coalesce(p.paid, 0) AS bonus_paid, coalesce(p.granted, 0) AS bonus_granted, a.change AS balance_change,
  (SELECT sum(b.change) FROM months b WHERE b.user_id = a.user_id AND b.m <= a.m) AS balance,
  (SELECT r.name FROM events e LEFT JOIN bonus_ranks r ON r.id = e.rank_id
   WHERE e.user_id = a.user_id AND e.event_type = 'user_rank' AND e.m <= a.m ORDER BY e.event_ts DESC, e.id DESC LIMIT 1) AS rank_name
FROM months a LEFT JOIN paid p ON p.user_id = a.user_id AND p.m = a.m LEFT JOIN bonus_users u ON u.id = a.user_id
