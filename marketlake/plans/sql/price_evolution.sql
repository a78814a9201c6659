SELECT a.name, c.full_date, sum(f.current_price) AS total_current_price
FROM loaded_prices f
LEFT JOIN loaded_assets a ON f.crypto_key = a.crypto_key
LEFT JOIN loaded_calendar c ON f.date_key = c.date_key
GROUP BY a.name, c.full_date
