SELECT CAST(row_number() OVER (ORDER BY f.market_cap_rank, f.date_key, f.crypto_key) AS INTEGER) AS position,
       a.name, a.symbol, f.current_price, f.market_cap, f.market_cap_rank
FROM loaded_prices f JOIN loaded_assets a ON f.crypto_key = a.crypto_key
ORDER BY f.market_cap_rank, f.date_key, f.crypto_key LIMIT 10
