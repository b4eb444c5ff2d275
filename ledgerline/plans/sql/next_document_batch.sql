WITH d AS (SELECT DISTINCT object_id, update_ts, object_value FROM order_docs),
after AS (
  SELECT * FROM d
  WHERE update_ts > TIMESTAMP '2023-01-15 00:00:00' OR (update_ts = TIMESTAMP '2023-01-15 00:00:00' AND object_id > '')
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY update_ts, object_id, object_value) AS INT) AS position, object_id, update_ts, object_value FROM after
)
SELECT * FROM ranked WHERE position <= 10000
