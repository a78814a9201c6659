SELECT 'dim_category' AS table_name, CAST(8 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_platform', CAST(9 AS BIGINT)
UNION ALL SELECT 'dim_crypto', count(*) FROM loaded_assets
UNION ALL SELECT 'dim_date', count(*) FROM loaded_calendar
UNION ALL SELECT 'fact_crypto_prices', count(*) FROM loaded_prices
