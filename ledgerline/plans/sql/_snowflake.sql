-- Shared prefix: the detail layer from whole source tables.
WITH users_v AS (
  SELECT object_id, update_ts, object_value,
    json_extract_string(object_value, '$._id') AS user_id,
    json_extract_string(object_value, '$.name') AS user_name,
    json_extract_string(object_value, '$.login') AS user_login
  FROM user_docs
  WHERE json_valid(object_value) AND json_type(object_value::JSON) = 'OBJECT'
    AND json_type(object_value, '$._id') = 'VARCHAR' AND json_type(object_value, '$.name') = 'VARCHAR'
    AND json_type(object_value, '$.login') = 'VARCHAR'
),
users_l AS (
  SELECT * FROM users_v
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1
),
users AS (
  SELECT row_number() OVER (ORDER BY user_id, user_name, user_login) AS id, user_id, user_name, user_login FROM users_l
),
rest_v AS (
  SELECT object_id, update_ts, object_value,
    json_extract_string(object_value, '$._id') AS restaurant_id,
    json_extract_string(object_value, '$.name') AS restaurant_name,
    CAST(json_extract_string(object_value, '$.update_ts') AS TIMESTAMP) AS doc_ts
  FROM restaurant_docs
  WHERE json_valid(object_value) AND json_type(object_value::JSON) = 'OBJECT'
    AND json_type(object_value, '$._id') = 'VARCHAR' AND json_type(object_value, '$.name') = 'VARCHAR'
    AND json_type(object_value, '$.update_ts') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(object_value, '$.update_ts'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND TRY_CAST(json_extract_string(object_value, '$.update_ts') AS TIMESTAMP) IS NOT NULL
    AND json_type(object_value, '$.menu') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(object_value, '$.menu[*]'), lambda x:
          json_type(x, '$._id') = 'VARCHAR' AND json_type(x, '$.name') = 'VARCHAR'
          AND json_type(x, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
          AND CAST(json_extract_string(x, '$.price') AS DECIMAL(19, 5)) >= 0)), true)
),
rest_l AS (
  SELECT * FROM rest_v
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1
),
restaurants AS (
  SELECT row_number() OVER (ORDER BY restaurant_id, restaurant_name, doc_ts) AS id, restaurant_id, restaurant_name,
    doc_ts AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
  FROM rest_l
),
items AS (
  SELECT object_id, update_ts, object_value, restaurant_id, doc_ts, pos,
    json_extract_string(object_value, '$.menu[' || pos || ']._id') AS product_id,
    json_extract_string(object_value, '$.menu[' || pos || '].name') AS product_name,
    CAST(json_extract_string(object_value, '$.menu[' || pos || '].price') AS DECIMAL(19, 5)) AS product_price
  FROM (SELECT *, unnest(range(CAST(json_array_length(object_value, '$.menu') AS BIGINT))) AS pos FROM rest_v)
),
items_l AS (
  SELECT * FROM items
  QUALIFY row_number() OVER (PARTITION BY restaurant_id, product_id ORDER BY update_ts DESC, object_value DESC, pos) = 1
),
products AS (
  SELECT row_number() OVER (ORDER BY i.restaurant_id, i.product_id) AS id, i.product_id, i.product_name, i.product_price,
    i.doc_ts AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to, r.id AS restaurant_id, i.restaurant_id AS restaurant_key
  FROM items_l i JOIN (SELECT restaurant_id, min(id) AS id FROM restaurants GROUP BY restaurant_id) r ON r.restaurant_id = i.restaurant_id
),
orders_v AS (
  SELECT object_id, update_ts, object_value,
    json_extract_string(object_value, '$._id') AS order_key,
    json_extract_string(object_value, '$.final_status') AS order_status,
    json_extract_string(object_value, '$.restaurant.id') AS restaurant_key,
    json_extract_string(object_value, '$.user.id') AS user_key,
    CAST(json_extract_string(object_value, '$.date') AS TIMESTAMP) AS ts
  FROM order_docs
  WHERE json_valid(object_value) AND json_type(object_value::JSON) = 'OBJECT'
    AND json_type(object_value, '$._id') = 'VARCHAR' AND json_type(object_value, '$.final_status') = 'VARCHAR'
    AND json_type(object_value, '$.restaurant.id') = 'VARCHAR' AND json_type(object_value, '$.user.id') = 'VARCHAR'
    AND json_type(object_value, '$.date') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(object_value, '$.date'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND TRY_CAST(json_extract_string(object_value, '$.date') AS TIMESTAMP) IS NOT NULL
),
orders_l AS (
  SELECT * FROM orders_v
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1
),
timestamps AS (
  SELECT row_number() OVER (ORDER BY ts) AS id, ts, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
    CAST(day(ts) AS INT) AS day, strftime(ts, '%H:%M:%S') AS time, CAST(ts AS DATE) AS date
  FROM (SELECT DISTINCT ts FROM orders_l WHERE year(ts) >= 2020 AND year(ts) < 2500)
),
restaurant_ids AS (SELECT restaurant_id, min(id) AS id FROM restaurants GROUP BY restaurant_id),
user_ids AS (SELECT user_id, min(id) AS id FROM users GROUP BY user_id),
orders AS (
  SELECT row_number() OVER (ORDER BY o.order_key, o.order_status, r.id, o.user_key, o.ts) AS id, o.order_key, o.order_status,
    r.id AS restaurant_id, t.id AS timestamp_id, u.id AS user_id
  FROM orders_l o
  JOIN restaurant_ids r ON r.restaurant_id = o.restaurant_key
  JOIN user_ids u ON u.user_id = o.user_key
  LEFT JOIN timestamps t ON t.ts = o.ts
),
order_ids AS (SELECT order_key, min(id) AS id FROM orders GROUP BY order_key),
events_v AS (
  SELECT id AS event_id, event_value, json_extract_string(event_value, '$.order_id') AS order_key
  FROM bonus_events
  WHERE event_type = 'bonus_transaction'
    AND json_valid(event_value) AND json_type(event_value::JSON) = 'OBJECT'
    AND json_type(event_value, '$.order_id') = 'VARCHAR' AND json_type(event_value, '$.product_payments') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(event_value, '$.product_payments[*]'), lambda x:
          json_type(x, '$.product_id') = 'VARCHAR'
          AND json_type(x, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
          AND json_type(x, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
          AND json_type(x, '$.product_cost') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
          AND json_type(x, '$.bonus_payment') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
          AND json_type(x, '$.bonus_grant') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'))), true)
),
lines AS (
  SELECT event_id, order_key, CAST(line_no AS INT) AS line_no,
    json_extract_string(event_value, '$.product_payments[' || line_no || '].product_id') AS product_key,
    CAST(json_extract_string(event_value, '$.product_payments[' || line_no || '].quantity') AS INT) AS count,
    CAST(json_extract_string(event_value, '$.product_payments[' || line_no || '].price') AS DECIMAL(19, 5)) AS price,
    CAST(json_extract_string(event_value, '$.product_payments[' || line_no || '].product_cost') AS DECIMAL(19, 5)) AS total_sum,
    CAST(json_extract_string(event_value, '$.product_payments[' || line_no || '].bonus_payment') AS DECIMAL(19, 5)) AS bonus_payment,
    CAST(json_extract_string(event_value, '$.product_payments[' || line_no || '].bonus_grant') AS DECIMAL(19, 5)) AS bonus_grant
  FROM (SELECT *, unnest(range(CAST(json_array_length(event_value, '$.product_payments') AS BIGINT))) AS line_no FROM events_v)
),
product_ids AS (SELECT product_id, max(id) AS product_sid FROM products GROUP BY product_id),
event_state AS (
  SELECT e.event_id, e.order_key, o.id AS order_sid,
    (SELECT count(*) FROM lines l LEFT JOIN product_ids p ON p.product_id = l.product_key
      WHERE l.event_id = e.event_id AND p.product_sid IS NULL) AS unknown_products
  FROM events_v e LEFT JOIN order_ids o ON o.order_key = e.order_key
),
facts AS (
  SELECT row_number() OVER (ORDER BY l.event_id, l.line_no) AS id, l.event_id, l.line_no,
    p.product_sid AS product_id, s.order_sid AS order_id, l.count, l.price, l.total_sum, l.bonus_payment, l.bonus_grant
  FROM lines l
  JOIN event_state s ON s.event_id = l.event_id AND s.order_sid IS NOT NULL AND s.unknown_products = 0
  JOIN product_ids p ON p.product_id = l.product_key
),
