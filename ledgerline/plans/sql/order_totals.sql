-- include: _snowflake
done AS (SELECT 1)
SELECT o.order_key, o.order_status, CAST(sum(f.total_sum) AS DECIMAL(19, 5)) AS order_total, CAST(count(*) AS INT) AS lines
FROM facts f JOIN orders o ON o.id = f.order_id
GROUP BY o.order_key, o.order_status
