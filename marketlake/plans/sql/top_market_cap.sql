WITH named AS (
  SELECT f.*, a.name FROM loaded_prices f LEFT JOIN loaded_assets a ON f.crypto_key = a.crypto_key
),
per AS (SELECT name, sum(market_cap) AS total_market_cap FROM named GROUP BY name)
SELECT name, total_market_cap, CAST(row_number() OVER (ORDER BY name IS NULL, total_market_cap DESC, name) AS INTEGER) AS position FROM per
