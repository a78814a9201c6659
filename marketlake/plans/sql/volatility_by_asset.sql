WITH named AS (
  SELECT f.*, a.name FROM loaded_prices f LEFT JOIN loaded_assets a ON f.crypto_key = a.crypto_key
),
per AS (SELECT name, sum(high_24h - low_24h) AS volatility FROM named GROUP BY name)
SELECT name, volatility, CAST(row_number() OVER (ORDER BY name IS NULL, volatility DESC, name) AS INTEGER) AS position FROM per
