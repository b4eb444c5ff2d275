SELECT record, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT fetch_ts) AS BIGINT) AS fetches, min(fetch_ts) AS first_fetch_ts
FROM delivery_feed GROUP BY record
