-- Shared prefix: delivery records stored once per class of equal JSON content
-- (keys in any order, numbers by value), keeping the first occurrence, and
-- their typed fields.
WITH feed AS (
  SELECT fetch_ts, record FROM delivery_feed
  WHERE json_valid(record) AND json_type(record::JSON) = 'OBJECT'
),
keyed AS (
  SELECT fetch_ts, record,
    list_sort(list_transform(json_keys(record), lambda k: k || '=' ||
      CASE WHEN json_type(record, '$."' || k || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
             THEN 'n' || CAST(CAST(json_extract(record, '$."' || k || '"') AS DECIMAL(38, 10)) AS VARCHAR)
           WHEN json_type(record, '$."' || k || '"') = 'VARCHAR'
             THEN 's' || json_extract_string(record, '$."' || k || '"')
           ELSE 'j' || CAST(json_extract(record, '$."' || k || '"') AS VARCHAR) END)) AS content
  FROM feed
),
firsts AS (
  SELECT record AS object_value, fetch_ts
  FROM keyed
  QUALIFY row_number() OVER (PARTITION BY content ORDER BY fetch_ts, record) = 1
),
stored AS (
  SELECT object_value, fetch_ts, row_number() OVER (ORDER BY fetch_ts, object_value) AS id FROM firsts
),
deliveries AS (
  SELECT object_value, fetch_ts,
    json_extract_string(object_value, '$.order_id') AS order_id,
    json_extract_string(object_value, '$.delivery_id') AS delivery_id,
    json_extract_string(object_value, '$.courier_id') AS courier_id,
    TRY_CAST(json_extract_string(object_value, '$.order_ts') AS TIMESTAMP) AS order_ts,
    TRY_CAST(json_extract_string(object_value, '$.delivery_ts') AS TIMESTAMP) AS delivery_ts,
    TRY_CAST(json_extract_string(object_value, '$.rate') AS DECIMAL(19, 5)) AS rate,
    TRY_CAST(json_extract_string(object_value, '$.sum') AS DECIMAL(19, 5)) AS "sum",
    TRY_CAST(json_extract_string(object_value, '$.tip_sum') AS DECIMAL(19, 5)) AS tip_sum
  FROM stored
),
