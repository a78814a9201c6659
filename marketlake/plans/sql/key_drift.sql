-- continues market_steps.sql
,
merged AS (SELECT crypto_key, coin_id FROM loaded_assets UNION ALL SELECT CAST(crypto_key AS BIGINT), coin_id FROM new_assets),
per AS (SELECT coin_id, count(DISTINCT run_date) AS days, count(DISTINCT crypto_key) AS batch_keys,
               arg_min(crypto_key, run_date) AS first_batch_key FROM dimc GROUP BY coin_id)
SELECT p.coin_id, CAST(days AS BIGINT) AS days, CAST(batch_keys AS BIGINT) AS batch_keys, first_batch_key,
       m.crypto_key AS warehouse_key,
       coalesce(batch_keys > 1 OR first_batch_key <> m.crypto_key, true) AS drifted
FROM per p LEFT JOIN merged m ON p.coin_id = m.coin_id
