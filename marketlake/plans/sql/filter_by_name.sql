SELECT f.fact_id, f.crypto_key, f.date_key, a.name, f.current_price, f.market_cap, c.full_date
FROM loaded_prices f
LEFT JOIN loaded_assets a ON f.crypto_key = a.crypto_key
LEFT JOIN loaded_calendar c ON f.date_key = c.date_key
WHERE a.name IN ('Wrapped Orvex', 'Orvex', 'Aethra')
