-- continues market_steps.sql
,
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS run_date),
pc AS (SELECT run_date, count(*) AS pages FROM counted GROUP BY run_date),
rc AS (SELECT run_date, count(*) AS records FROM raw GROUP BY run_date)
SELECT d.run_date, CAST(coalesce(pages, 0) AS BIGINT) AS pages, CAST(coalesce(records, 0) AS BIGINT) AS records,
       coalesce(pages, 0) > 0 AS present
FROM days d LEFT JOIN pc USING (run_date) LEFT JOIN rc USING (run_date)
