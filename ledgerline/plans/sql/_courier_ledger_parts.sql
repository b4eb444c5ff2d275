rates AS (
  SELECT courier_id, CAST(year(order_ts) AS INT) AS year, CAST(month(order_ts) AS INT) AS month,
    CAST(CAST((200 * CAST(sum(rate) AS BIGINT) + count(rate)) // (2 * count(rate)) AS INT) * 0.01 AS DECIMAL(4, 3)) AS rate_avg
  FROM deliveries
  WHERE courier_id IS NOT NULL AND order_ts IS NOT NULL
  GROUP BY ALL
  HAVING count(rate) > 0
),
priced AS (
  SELECT d.order_id, CAST(year(d.order_ts) AS INT) AS settlement_year, CAST(month(d.order_ts) AS INT) AS settlement_month,
    d."sum" AS order_sum, d.courier_id, d.tip_sum,
    CASE WHEN r.rate_avg < 4 THEN greatest(d."sum" * 0.05, 100)
         WHEN r.rate_avg < 4.5 THEN greatest(d."sum" * 0.07, 150)
         WHEN r.rate_avg < 4.9 THEN greatest(d."sum" * 0.08, 175)
         WHEN r.rate_avg <= 5 THEN greatest(d."sum" * 0.10, 200) END AS pay
  FROM deliveries d
  LEFT JOIN rates r ON r.courier_id = d.courier_id AND r.year = year(d.order_ts) AND r.month = month(d.order_ts)
  WHERE d.order_ts IS NOT NULL
),
orders_couriers AS (
  SELECT order_id, settlement_year, settlement_month, CAST(order_sum AS DECIMAL(19, 5)) AS order_sum, courier_id,
    CAST(round(pay, 5) AS DECIMAL(19, 5)) AS courier_order_sum,
    CAST(tip_sum AS DECIMAL(19, 5)) AS courier_tips_sum,
    CAST(round((pay + tip_sum) * 0.95, 5) AS DECIMAL(19, 5)) AS courier_reward_sum
  FROM priced
),
latest_fetch AS (
  SELECT DISTINCT record FROM courier_feed WHERE fetch_ts = (SELECT max(fetch_ts) FROM courier_feed)
),
couriers AS (
  SELECT row_number() OVER (ORDER BY courier_id, courier_name) AS id, courier_id, courier_name
  FROM (
    SELECT DISTINCT json_extract_string(record, '$._id') AS courier_id, json_extract_string(record, '$.name') AS courier_name
    FROM latest_fetch
    WHERE json_valid(record) AND json_type(record, '$._id') = 'VARCHAR' AND json_type(record, '$.name') = 'VARCHAR'
  )
),
names AS (
  SELECT courier_id, arg_min(courier_name, id) AS courier_name FROM couriers GROUP BY courier_id
),
