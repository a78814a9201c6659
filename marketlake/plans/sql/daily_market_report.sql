WITH groups AS (
  SELECT date_key, category_key, count(*) AS assets, sum(market_cap) AS market_cap, sum(total_volume) AS total_volume
  FROM loaded_prices GROUP BY date_key, category_key
),
leaders AS (
  SELECT date_key, category_key, crypto_key,
         row_number() OVER (PARTITION BY date_key, category_key ORDER BY market_cap_rank = 0, market_cap_rank, market_cap DESC, fact_id) AS place
  FROM loaded_prices
)
SELECT g.date_key, g.category_key, c.full_date,
       ['Layer 1', 'Layer 2', 'DeFi', 'Stablecoin', 'Oracle', 'Exchange', 'Meme', 'Other'][g.category_key] AS category_name,
       g.assets, g.market_cap, g.total_volume,
       g.market_cap / nullif((SELECT sum(d.market_cap) FROM groups d WHERE d.date_key = g.date_key), 0) AS share_of_day,
       100 * (g.market_cap / nullif(b.market_cap, 0) - 1) AS change_pct, a.name AS leader
FROM groups g
LEFT JOIN groups b ON b.category_key = g.category_key AND b.date_key = (SELECT max(d.date_key) FROM groups d WHERE d.date_key < g.date_key)
JOIN leaders l ON l.date_key = g.date_key AND l.category_key = g.category_key AND l.place = 1
LEFT JOIN loaded_assets a ON a.crypto_key = l.crypto_key
LEFT JOIN loaded_calendar c ON c.date_key = g.date_key
