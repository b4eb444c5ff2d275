-- include: _own_documents
amounts AS (
-- include: _snowflake
sums AS (SELECT order_key, sum(total_sum) AS facts_total FROM facts JOIN orders ON orders.id = facts.order_id GROUP BY order_key)
SELECT o.order_key, facts_total,
  CASE WHEN json_type(o.object_value, '$.cost') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(o.object_value, '$.cost') AS DECIMAL(19, 5)) END AS order_cost
FROM orders_l o LEFT JOIN sums USING (order_key) WHERE o.order_status = 'CLOSED'
),
delivered AS (
-- include: _stored_deliveries
last AS (SELECT * FROM deliveries WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetch_ts DESC, object_value DESC) = 1)
SELECT order_id AS order_key, CASE WHEN json_type(object_value, '$.sum') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN "sum" END AS delivery_sum FROM last
),
judged AS (
  SELECT order_key, order_cost, facts_total, delivery_sum, list_filter([
    CASE WHEN order_cost IS NULL THEN 'no_cost' END, CASE WHEN facts_total IS NULL THEN 'no_facts' END, CASE WHEN delivery_sum IS NULL THEN 'no_delivery' END,
    CASE WHEN facts_total <> order_cost THEN 'facts_differ' END, CASE WHEN delivery_sum <> order_cost THEN 'delivery_differs' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM amounts LEFT JOIN delivered USING (order_key)
)
SELECT * FROM judged WHERE len(issues) > 0
