-- continues market_steps.sql
SELECT run_date, pos, id AS coin_id, last_updated AS raw, CAST(p_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS collected_at,
       CAST(strftime(CAST(p_ts AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS BIGINT) AS date_key, (last_updated IS NULL OR p_ts IS NOT NULL) AS valid
FROM flagged WHERE kept
