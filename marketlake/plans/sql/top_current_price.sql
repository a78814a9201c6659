WITH named AS (
  SELECT f.*, a.name FROM loaded_prices f LEFT JOIN loaded_assets a ON f.crypto_key = a.crypto_key
),
per AS (SELECT name, sum(current_price) AS total_current_price FROM named GROUP BY name)
SELECT name, total_current_price, CAST(row_number() OVER (ORDER BY name IS NULL, total_current_price DESC, name) AS INTEGER) AS position FROM per
