-- Shared prefix: document versions whose _id is that of their document, under the tables' own names.
WITH restaurant_docs AS (
  SELECT * FROM main.restaurant_docs WHERE CASE WHEN json_valid(object_value) THEN json_extract_string(object_value, '$._id') = object_id END
),
user_docs AS (
  SELECT * FROM main.user_docs WHERE CASE WHEN json_valid(object_value) THEN json_extract_string(object_value, '$._id') = object_id END
),
order_docs AS (
  SELECT * FROM main.order_docs WHERE CASE WHEN json_valid(object_value) THEN json_extract_string(object_value, '$._id') = object_id END
),
