SELECT CAST(row_number() OVER (ORDER BY record) AS BIGINT) AS id, record AS object_value
FROM (SELECT DISTINCT record FROM courier_feed WHERE fetch_ts = (SELECT max(fetch_ts) FROM courier_feed))
