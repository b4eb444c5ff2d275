-- include: _stored_deliveries
done AS (SELECT 1)
SELECT object_value, order_id, delivery_id, order_ts FROM deliveries
WHERE order_ts >= TIMESTAMP '2023-01-25 00:00:00' AND order_ts < TIMESTAMP '2023-02-01 00:00:00'
