-- continues market_steps.sql
,
dd AS (SELECT DISTINCT run_date, CAST(strftime(CAST(collected_at AS DATE), '%Y%m%d') AS BIGINT) AS date_key FROM silver),
o AS (
  SELECT f.run_date,
         CAST(count_if(d.crypto_key IS NULL) AS BIGINT) AS asset_orphans,
         CAST(count_if(dd.date_key IS NULL) AS BIGINT) AS date_orphans,
         CAST(count_if(f.category_key IS NULL OR f.category_key NOT BETWEEN 1 AND 8) AS BIGINT) AS category_orphans,
         CAST(count_if(f.platform_key IS NULL OR f.platform_key NOT BETWEEN 1 AND 9) AS BIGINT) AS platform_orphans
  FROM fact f
  LEFT JOIN dimc d ON f.run_date = d.run_date AND f.crypto_key = d.crypto_key
  LEFT JOIN dd ON f.run_date = dd.run_date AND f.date_key = dd.date_key
  GROUP BY f.run_date)
SELECT run_date, asset_orphans, date_orphans, category_orphans, platform_orphans,
       asset_orphans + date_orphans + category_orphans + platform_orphans = 0 AS ok,
       CASE WHEN asset_orphans > 0 THEN 'asset' WHEN date_orphans > 0 THEN 'date'
            WHEN category_orphans > 0 THEN 'category' WHEN platform_orphans > 0 THEN 'platform' END AS failed_key
FROM o
