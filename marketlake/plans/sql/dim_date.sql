-- continues market_steps.sql
,
days AS (SELECT DISTINCT run_date, CAST(collected_at AS DATE) AS d FROM silver)
SELECT run_date, CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
         CAST(week(d) AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day, strftime(d, '%A') AS day_name,
         isodow(d) >= 6 AS is_weekend FROM days
