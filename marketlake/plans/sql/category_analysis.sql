WITH named AS (
  SELECT f.*, a.name FROM loaded_prices f LEFT JOIN loaded_assets a ON f.crypto_key = a.crypto_key
),
n AS (SELECT category_key, count(DISTINCT name) AS names FROM named GROUP BY category_key)
SELECT CAST(t.category_key AS BIGINT) AS category_key, t.category_name, CAST(coalesce(n.names, 0) AS BIGINT) AS names,
       CAST(CASE t.category_name WHEN 'Other' THEN 1 WHEN 'Layer 1' THEN 2 WHEN 'Stablecoin' THEN 3 WHEN 'Meme' THEN 4 WHEN 'Exchange' THEN 5 WHEN 'DeFi' THEN 6 WHEN 'Oracle' THEN 7 WHEN 'Layer 2' THEN 8 END AS INTEGER) AS sort_order
FROM (VALUES (1, 'Layer 1', 'Base blockchain protocols'), (2, 'Layer 2', 'Scaling and rollup solutions'), (3, 'DeFi', 'Decentralized finance protocols'), (4, 'Stablecoin', 'Price-stable assets'), (5, 'Oracle', 'Data feed and oracle protocols'), (6, 'Exchange', 'Centralized and decentralized exchange tokens'), (7, 'Meme', 'Community-driven meme tokens'), (8, 'Other', 'Uncategorized or cross-category')) AS t(category_key, category_name, category_desc) LEFT JOIN n ON t.category_key = n.category_key
