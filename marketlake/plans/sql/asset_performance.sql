-- continues market_steps.sql
,
series AS (
  SELECT coin_id, run_date, name, current_price AS price, lag(current_price) OVER days AS before, max(current_price) OVER days AS peak
  FROM silver WHERE NOT isinf(current_price)
  WINDOW days AS (PARTITION BY coin_id ORDER BY run_date)
)
SELECT coin_id, arg_max(name, run_date) AS name, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS days,
       100 * (arg_max(price, run_date) / arg_min(price, run_date) - 1) AS return_pct,
       stddev_samp(ln(price / before)) AS volatility, max(100 * (1 - price / peak)) AS max_drawdown_pct
FROM series GROUP BY coin_id
