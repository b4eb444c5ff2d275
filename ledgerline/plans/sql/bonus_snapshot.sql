SELECT 'bonus_ranks' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(max(id) AS BIGINT) AS max_id FROM bonus_ranks
UNION ALL
SELECT 'bonus_users', CAST(count(*) AS BIGINT), CAST(max(id) AS BIGINT) FROM bonus_users
