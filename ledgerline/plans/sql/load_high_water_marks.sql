WITH r AS (SELECT update_ts, object_id FROM restaurant_docs ORDER BY update_ts DESC, object_id DESC LIMIT 1),
u AS (SELECT update_ts, object_id FROM user_docs ORDER BY update_ts DESC, object_id DESC LIMIT 1),
o AS (SELECT update_ts, object_id FROM order_docs ORDER BY update_ts DESC, object_id DESC LIMIT 1)
SELECT 'restaurants' AS workflow, coalesce((SELECT update_ts FROM r), TIMESTAMP '2022-01-01 00:00:00') AS cursor_ts,
  coalesce((SELECT object_id FROM r), '') AS cursor_key, CAST(NULL AS BIGINT) AS cursor_id
UNION ALL
SELECT 'users', coalesce((SELECT update_ts FROM u), TIMESTAMP '2022-01-01 00:00:00'), coalesce((SELECT object_id FROM u), ''), NULL
UNION ALL
SELECT 'orders', coalesce((SELECT update_ts FROM o), TIMESTAMP '2022-01-01 00:00:00'), coalesce((SELECT object_id FROM o), ''), NULL
UNION ALL
SELECT 'events', NULL, NULL, coalesce(max(id), -1) FROM bonus_events
UNION ALL
SELECT 'bonus_users', NULL, NULL, coalesce(max(id), -1) FROM bonus_users
UNION ALL
SELECT 'ranks', NULL, NULL, coalesce(max(id), -1) FROM bonus_ranks
