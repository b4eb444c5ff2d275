-- include: _snowflake
v AS (SELECT DISTINCT object_id, update_ts, object_value, doc_ts, restaurant_id, restaurant_name FROM rest_v),
flagged AS (
  SELECT *, row_number() OVER w = 1 OR lag(restaurant_name) OVER w IS DISTINCT FROM restaurant_name AS start
  FROM v WINDOW w AS (PARTITION BY object_id ORDER BY doc_ts, update_ts, object_value)
)
SELECT restaurant_id, restaurant_name, doc_ts AS active_from,
  coalesce(lead(doc_ts) OVER (PARTITION BY object_id ORDER BY doc_ts, update_ts, object_value), TIMESTAMP '2099-12-31 00:00:00') AS active_to
FROM flagged WHERE start
