WITH v AS (
  SELECT DISTINCT object_id, update_ts, object_value,
    json_extract_string(object_value, '$._id') AS user_id,
    json_extract_string(object_value, '$.name') AS user_name,
    json_extract_string(object_value, '$.login') AS user_login,
    CASE WHEN regexp_full_match(json_extract_string(object_value, '$.update_ts'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN TRY_CAST(json_extract_string(object_value, '$.update_ts') AS TIMESTAMP) END AS doc_ts
  FROM user_docs
  WHERE json_valid(object_value) AND json_type(object_value::JSON) = 'OBJECT'
    AND json_type(object_value, '$._id') = 'VARCHAR' AND json_type(object_value, '$.name') = 'VARCHAR'
    AND json_type(object_value, '$.login') = 'VARCHAR'
),
flagged AS (
  SELECT *, row_number() OVER w = 1 OR (lag(user_name) OVER w, lag(user_login) OVER w) IS DISTINCT FROM (user_name, user_login) AS start
  FROM v WINDOW w AS (PARTITION BY object_id ORDER BY doc_ts NULLS FIRST, update_ts, object_value)
)
SELECT user_id, user_name, user_login, doc_ts AS active_from,
  coalesce(lead(doc_ts) OVER (PARTITION BY object_id ORDER BY doc_ts NULLS FIRST, update_ts, object_value), TIMESTAMP '2099-12-31 00:00:00') AS active_to
FROM flagged WHERE start
