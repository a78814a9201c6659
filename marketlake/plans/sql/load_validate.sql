-- continues market_steps.sql
,
after AS (SELECT date_key FROM loaded_prices UNION ALL SELECT date_key FROM appended),
acc AS (SELECT DISTINCT run_date FROM silver)
SELECT acc.run_date, CAST(strftime(acc.run_date, '%Y%m%d') AS BIGINT) AS date_key,
       CAST((SELECT count(*) FROM after WHERE after.date_key = CAST(strftime(acc.run_date, '%Y%m%d') AS BIGINT)) AS BIGINT) AS fact_rows,
       (SELECT count(*) FROM after WHERE after.date_key = CAST(strftime(acc.run_date, '%Y%m%d') AS BIGINT)) > 0 AS ok
FROM acc
