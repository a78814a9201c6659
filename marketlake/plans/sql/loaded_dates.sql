-- continues market_steps.sql
SELECT DISTINCT date_key FROM fact WHERE date_key IN (SELECT date_key FROM loaded_prices)
