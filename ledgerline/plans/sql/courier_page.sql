WITH latest AS (
  SELECT DISTINCT record FROM courier_feed WHERE fetch_ts = (SELECT max(fetch_ts) FROM courier_feed)
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY json_extract_string(record, '$._id'), record) AS INT) AS position,
    json_extract_string(record, '$._id') AS courier_id, record
  FROM latest WHERE json_valid(record) AND json_type(record, '$._id') = 'VARCHAR'
)
SELECT * FROM ranked WHERE position BETWEEN 51 AND 100
