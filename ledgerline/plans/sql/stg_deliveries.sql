-- include: _stored_deliveries
done AS (SELECT 1)
SELECT CAST(id AS BIGINT) AS id, object_value, fetch_ts FROM stored
