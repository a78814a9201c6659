-- continues market_steps.sql
SELECT crypto_key, coin_id, name, symbol, category_key, platform_key FROM loaded_assets
UNION ALL
SELECT CAST(crypto_key AS BIGINT), coin_id, name, symbol, category_key, platform_key FROM new_assets
