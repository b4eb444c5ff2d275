-- include: _stored_deliveries
-- include: _courier_ledger_parts
done AS (SELECT 1)
SELECT CAST(id AS BIGINT) AS id, courier_id, courier_name FROM couriers
