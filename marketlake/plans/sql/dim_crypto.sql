-- continues market_steps.sql
SELECT run_date, crypto_key, coin_id, name, symbol, category_key, platform_key FROM dimc
