-- include: _stored_deliveries
done AS (SELECT 1)
SELECT delivery_id, CAST(count(*) AS BIGINT) AS versions,
  arg_min(tip_sum, (fetch_ts, object_value)) AS first_tip, arg_max(tip_sum, (fetch_ts, object_value)) AS last_tip,
  arg_min(rate, (fetch_ts, object_value)) AS first_rate, arg_max(rate, (fetch_ts, object_value)) AS last_rate
FROM deliveries WHERE delivery_id IS NOT NULL
GROUP BY delivery_id HAVING count(*) >= 2
