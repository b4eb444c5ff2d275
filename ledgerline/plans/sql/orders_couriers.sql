-- include: _stored_deliveries
-- include: _courier_ledger_parts
done AS (SELECT 1)
SELECT * FROM orders_couriers
