-- include: _stored_deliveries
done AS (SELECT 1)
SELECT courier_id, CAST(year(order_ts) AS INT) AS year, CAST(month(order_ts) AS INT) AS month, CAST(count(*) AS BIGINT) AS deliveries
FROM deliveries
WHERE courier_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY ALL
HAVING count(rate) = 0
