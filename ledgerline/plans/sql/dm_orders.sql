-- include: _snowflake
done AS (SELECT 1)
SELECT * FROM orders
