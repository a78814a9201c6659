WITH d AS (
  SELECT a.name, c.full_date, f.current_price, f.market_cap, f.high_24h - f.low_24h AS rng
  FROM loaded_prices f
  JOIN loaded_assets a ON f.crypto_key = a.crypto_key
  LEFT JOIN loaded_calendar c ON f.date_key = c.date_key
  WHERE a.name IN ('Wrapped Orvex', 'Orvex'))
SELECT 'kpi_current_price' AS panel, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS DATE) AS full_date, sum(current_price) AS value FROM d
UNION ALL SELECT 'kpi_market_cap', NULL, NULL, sum(market_cap) FROM d
UNION ALL SELECT 'volatility', name, NULL, sum(rng) FROM d GROUP BY name
UNION ALL SELECT 'price_evolution', name, full_date, sum(current_price) FROM d GROUP BY name, full_date
