-- continues market_steps.sql
SELECT count(*) AS count, avg(current_price) AS mean, stddev_samp(current_price) AS std, min(current_price) AS min,
       quantile_cont(current_price, 0.25) AS q25, quantile_cont(current_price, 0.5) AS q50,
       quantile_cont(current_price, 0.75) AS q75, max(current_price) AS max
FROM silver
