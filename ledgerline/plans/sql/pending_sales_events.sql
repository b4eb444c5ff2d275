-- include: _snowflake
done AS (SELECT 1)
SELECT event_id, order_key,
  concat_ws(',', CASE WHEN order_sid IS NULL THEN 'order' END, CASE WHEN unknown_products > 0 THEN 'product' END) AS reason,
  CAST(unknown_products AS INT) AS unknown_products
FROM event_state WHERE order_sid IS NULL OR unknown_products > 0
