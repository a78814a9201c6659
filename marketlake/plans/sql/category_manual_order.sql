SELECT category_key, category_name,
       CAST(coalesce(CASE category_name WHEN 'Other' THEN 1 WHEN 'Layer 1' THEN 2 WHEN 'Stablecoin' THEN 3 WHEN 'Meme' THEN 4 WHEN 'Exchange' THEN 5 WHEN 'DeFi' THEN 6 WHEN 'Oracle' THEN 7 WHEN 'Layer 2' THEN 8 END, 8 + sum(CASE WHEN (CASE category_name WHEN 'Other' THEN 1 WHEN 'Layer 1' THEN 2 WHEN 'Stablecoin' THEN 3 WHEN 'Meme' THEN 4 WHEN 'Exchange' THEN 5 WHEN 'DeFi' THEN 6 WHEN 'Oracle' THEN 7 WHEN 'Layer 2' THEN 8 END) IS NULL THEN 1 ELSE 0 END) OVER (ORDER BY category_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS INTEGER) AS sort_order
FROM loaded_categories
