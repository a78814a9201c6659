-- continues market_steps.sql
SELECT run_date, pos, id AS coin_id, p_current_price AS current_price, p_market_cap AS market_cap, p_market_cap_rank AS market_cap_rank, p_total_volume AS total_volume, p_high_24h AS high_24h, p_low_24h AS low_24h, p_price_change_24h AS price_change_24h, p_price_change_pct_24h AS price_change_pct_24h FROM parsed
