-- continues market_steps.sql
,
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY market_cap DESC, coin_id) AS rk FROM silver)
SELECT run_date, CAST(rk - 1 AS BIGINT) AS pos, coin_id, name, symbol, current_price, market_cap FROM ranked WHERE rk <= 50
