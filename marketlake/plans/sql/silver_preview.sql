-- continues market_steps.sql
SELECT run_date, pos, coin_id, symbol, name, current_price, market_cap, market_cap_rank, collected_at
FROM silver ORDER BY run_date, pos LIMIT 5
