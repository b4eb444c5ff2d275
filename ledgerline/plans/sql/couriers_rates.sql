-- include: _stored_deliveries
-- include: _courier_ledger_parts
done AS (SELECT 1)
SELECT courier_id, year, month, rate_avg FROM rates
