-- continues market_steps.sql
,
cols AS (SELECT * FROM (VALUES (1, 'coin_id', 'string'), (2, 'symbol', 'string'), (3, 'name', 'string'), (4, 'current_price', 'double'), (5, 'market_cap', 'double'), (6, 'market_cap_rank', 'double'), (7, 'total_volume', 'double'), (8, 'high_24h', 'double'), (9, 'low_24h', 'double'), (10, 'price_change_24h', 'double'), (11, 'price_change_pct_24h', 'double'), (12, 'collected_at', 'timestamp')) AS t(ordinal, column_name, data_type)),
counts AS (SELECT count(*) AS row_count, coalesce(count_if(coin_id IS NULL), 0) AS n_coin_id, coalesce(count_if(symbol IS NULL), 0) AS n_symbol, coalesce(count_if(name IS NULL), 0) AS n_name, coalesce(count_if(current_price IS NULL), 0) AS n_current_price, coalesce(count_if(market_cap IS NULL), 0) AS n_market_cap, coalesce(count_if(market_cap_rank IS NULL), 0) AS n_market_cap_rank, coalesce(count_if(total_volume IS NULL), 0) AS n_total_volume, coalesce(count_if(high_24h IS NULL), 0) AS n_high_24h, coalesce(count_if(low_24h IS NULL), 0) AS n_low_24h, coalesce(count_if(price_change_24h IS NULL), 0) AS n_price_change_24h, coalesce(count_if(price_change_pct_24h IS NULL), 0) AS n_price_change_pct_24h, coalesce(count_if(collected_at IS NULL), 0) AS n_collected_at FROM silver)
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, data_type,
       CAST(CASE column_name WHEN 'coin_id' THEN n_coin_id WHEN 'symbol' THEN n_symbol WHEN 'name' THEN n_name WHEN 'current_price' THEN n_current_price WHEN 'market_cap' THEN n_market_cap WHEN 'market_cap_rank' THEN n_market_cap_rank WHEN 'total_volume' THEN n_total_volume WHEN 'high_24h' THEN n_high_24h WHEN 'low_24h' THEN n_low_24h WHEN 'price_change_24h' THEN n_price_change_24h WHEN 'price_change_pct_24h' THEN n_price_change_pct_24h WHEN 'collected_at' THEN n_collected_at END AS BIGINT) AS null_count,
       CAST(row_count AS BIGINT) AS row_count
FROM cols, counts
