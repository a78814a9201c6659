-- continues market_steps.sql
,
known AS (SELECT * FROM silver WHERE NOT isinf(current_price) AND NOT isinf(market_cap)),
days AS (
  SELECT coin_id, CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS price_date FROM known GROUP BY coin_id
)
SELECT d.coin_id, d.price_date, k.run_date AS observed_on, k.name, k.current_price AS price, k.market_cap
FROM days d ASOF JOIN known k ON d.coin_id = k.coin_id AND d.price_date >= k.run_date
