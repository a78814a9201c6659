WITH f AS (
  SELECT f.crypto_key, a.name, f.date_key, f.current_price,
         lag(f.date_key) OVER (PARTITION BY f.crypto_key ORDER BY f.date_key) AS previous_date_key,
         lag(f.current_price) OVER (PARTITION BY f.crypto_key ORDER BY f.date_key) AS previous_price
  FROM loaded_prices f LEFT JOIN loaded_assets a ON f.crypto_key = a.crypto_key)
SELECT crypto_key, name, date_key, previous_date_key, current_price, previous_price,
       current_price - previous_price AS price_change,
       CASE WHEN previous_price <> 0 THEN (current_price - previous_price) / previous_price * 100 END AS price_change_pct
FROM f
