WITH named AS (
  SELECT f.*, a.name FROM loaded_prices f LEFT JOIN loaded_assets a ON f.crypto_key = a.crypto_key
),
n AS (SELECT platform_key, count(DISTINCT name) AS names FROM named GROUP BY platform_key)
SELECT CAST(t.platform_key AS BIGINT) AS platform_key, t.platform_name, CAST(coalesce(n.names, 0) AS BIGINT) AS names,
       CAST(row_number() OVER (ORDER BY lower(t.platform_name)) AS INTEGER) AS position
FROM (VALUES (1, 'Bitcoin', 'Bitcoin'), (2, 'Ethereum', 'EVM'), (3, 'Solana', 'Solana'), (4, 'BNB Chain', 'EVM'), (5, 'Avalanche', 'EVM'), (6, 'Cardano', 'Cardano'), (7, 'Polkadot', 'Substrate'), (8, 'Tron', 'Tron'), (9, 'Native', 'Own chain')) AS t(platform_key, platform_name, blockchain) LEFT JOIN n ON t.platform_key = n.platform_key
