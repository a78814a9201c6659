-- continues market_steps.sql
,
known AS (SELECT * FROM silver WHERE NOT isinf(current_price) AND NOT isinf(market_cap)),
days AS (
  SELECT coin_id, CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS price_date FROM known GROUP BY coin_id
),
panel AS (
  SELECT d.coin_id, d.price_date, k.current_price AS price, k.market_cap
  FROM days d ASOF JOIN known k ON d.coin_id = k.coin_id AND d.price_date >= k.run_date
),
moves AS (
  SELECT unnest([0, coalesce(m.category_key, 8)]) AS category_key, a.price_date, b.market_cap AS cap, b.market_cap * (a.price / b.price) AS grown
  FROM panel a LEFT JOIN panel b ON a.coin_id = b.coin_id AND b.price_date = a.price_date - 1
  LEFT JOIN asset_mapping m ON a.coin_id = m.coin_id
),
grouped AS (SELECT category_key, price_date, count(cap) AS assets, sum(cap) AS cap, sum(grown) AS grown FROM moves GROUP BY ALL),
calendar AS (
  SELECT category_key, CAST(unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY)) AS DATE) AS price_date FROM grouped GROUP BY category_key
)
SELECT CAST(c.category_key AS BIGINT) AS category_key, c.price_date AS index_date, coalesce(g.assets, 0) AS assets,
       100 * product(CASE WHEN coalesce(g.cap, 0) = 0 THEN 1.0 ELSE g.grown / g.cap END) OVER (PARTITION BY c.category_key ORDER BY c.price_date) AS index_value
FROM calendar c LEFT JOIN grouped g ON c.category_key = g.category_key AND c.price_date = g.price_date
