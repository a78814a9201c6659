WITH d AS (
  SELECT a.name, c.full_date, f.category_key, f.platform_key, f.current_price, f.market_cap, f.high_24h - f.low_24h AS rng
  FROM loaded_prices f
  LEFT JOIN loaded_assets a ON f.crypto_key = a.crypto_key
  LEFT JOIN loaded_calendar c ON f.date_key = c.date_key)
SELECT 'kpi_current_price' AS panel, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS DATE) AS full_date, sum(current_price) AS value FROM d
UNION ALL SELECT 'kpi_market_cap', NULL, NULL, sum(market_cap) FROM d
UNION ALL SELECT 'top_market_cap', name, NULL, sum(market_cap) FROM d GROUP BY name
UNION ALL SELECT 'top_current_price', name, NULL, sum(current_price) FROM d GROUP BY name
UNION ALL SELECT 'volatility', name, NULL, sum(rng) FROM d GROUP BY name
UNION ALL SELECT 'price_evolution', name, full_date, sum(current_price) FROM d GROUP BY name, full_date
UNION ALL SELECT 'category_analysis', t.category_name, NULL, CAST(coalesce(n, 0) AS DOUBLE)
  FROM (VALUES (1, 'Layer 1', 'Base blockchain protocols'), (2, 'Layer 2', 'Scaling and rollup solutions'), (3, 'DeFi', 'Decentralized finance protocols'), (4, 'Stablecoin', 'Price-stable assets'), (5, 'Oracle', 'Data feed and oracle protocols'), (6, 'Exchange', 'Centralized and decentralized exchange tokens'), (7, 'Meme', 'Community-driven meme tokens'), (8, 'Other', 'Uncategorized or cross-category')) AS t(category_key, category_name, category_desc) LEFT JOIN (SELECT category_key, count(DISTINCT name) AS n FROM d GROUP BY category_key) x ON t.category_key = x.category_key
UNION ALL SELECT 'platform_analysis', t.platform_name, NULL, CAST(coalesce(n, 0) AS DOUBLE)
  FROM (VALUES (1, 'Bitcoin', 'Bitcoin'), (2, 'Ethereum', 'EVM'), (3, 'Solana', 'Solana'), (4, 'BNB Chain', 'EVM'), (5, 'Avalanche', 'EVM'), (6, 'Cardano', 'Cardano'), (7, 'Polkadot', 'Substrate'), (8, 'Tron', 'Tron'), (9, 'Native', 'Own chain')) AS t(platform_key, platform_name, blockchain) LEFT JOIN (SELECT platform_key, count(DISTINCT name) AS n FROM d GROUP BY platform_key) x ON t.platform_key = x.platform_key
