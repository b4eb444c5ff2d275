WITH ok AS (
  SELECT object_id, object_value, update_ts FROM order_docs
  WHERE json_valid(object_value) AND json_type(object_value::JSON) = 'OBJECT'
    AND json_type(object_value, '$._id') = 'VARCHAR' AND json_extract_string(object_value, '$._id') = object_id
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY object_id) AS BIGINT) AS id, object_id, object_value, update_ts FROM ok
