-- continues market_steps.sql
SELECT run_date, CAST(collected_at AS DATE) AS full_date, count(*) AS rows FROM silver GROUP BY ALL
