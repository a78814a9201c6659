SELECT f.fact_id, f.crypto_key, f.date_key, f.category_key, f.platform_key, f.current_price, f.high_24h, f.low_24h, f.price_change_24h, f.price_change_pct_24h, f.total_volume, f.market_cap, f.market_cap_rank,
       a.coin_id, a.name, a.symbol, c.full_date, c.year, c.quarter, c.month, c.month_name, c.week, c.day, c.day_name, c.is_weekend,
       k.category_name, k.category_desc, p.platform_name, p.blockchain
FROM loaded_prices f
LEFT JOIN loaded_assets a ON f.crypto_key = a.crypto_key
LEFT JOIN loaded_calendar c ON f.date_key = c.date_key
LEFT JOIN (VALUES (1, 'Layer 1', 'Base blockchain protocols'), (2, 'Layer 2', 'Scaling and rollup solutions'), (3, 'DeFi', 'Decentralized finance protocols'), (4, 'Stablecoin', 'Price-stable assets'), (5, 'Oracle', 'Data feed and oracle protocols'), (6, 'Exchange', 'Centralized and decentralized exchange tokens'), (7, 'Meme', 'Community-driven meme tokens'), (8, 'Other', 'Uncategorized or cross-category')) AS k(category_key, category_name, category_desc) ON f.category_key = k.category_key
LEFT JOIN (VALUES (1, 'Bitcoin', 'Bitcoin'), (2, 'Ethereum', 'EVM'), (3, 'Solana', 'Solana'), (4, 'BNB Chain', 'EVM'), (5, 'Avalanche', 'EVM'), (6, 'Cardano', 'Cardano'), (7, 'Polkadot', 'Substrate'), (8, 'Tron', 'Tron'), (9, 'Native', 'Own chain')) AS p(platform_key, platform_name, blockchain) ON f.platform_key = p.platform_key
