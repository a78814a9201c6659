WITH c AS (
  SELECT count_if(a.crypto_key IS NULL) AS n1, count_if(d.date_key IS NULL) AS n2,
         count_if(f.category_key IS NULL OR f.category_key NOT BETWEEN 1 AND 8) AS n3,
         count_if(f.platform_key IS NULL OR f.platform_key NOT BETWEEN 1 AND 9) AS n4
  FROM loaded_prices f
  LEFT JOIN (SELECT DISTINCT crypto_key FROM loaded_assets) a ON f.crypto_key = a.crypto_key
  LEFT JOIN (SELECT DISTINCT date_key FROM loaded_calendar) d ON f.date_key = d.date_key),
r AS (
  SELECT 1 AS check_order, 'crypto_key' AS key_column, n1 AS orphan_rows FROM c
  UNION ALL SELECT 2, 'date_key', n2 FROM c
  UNION ALL SELECT 3, 'category_key', n3 FROM c
  UNION ALL SELECT 4, 'platform_key', n4 FROM c)
SELECT CAST(check_order AS INTEGER) AS check_order, key_column, CAST(orphan_rows AS BIGINT) AS orphan_rows, orphan_rows = 0 AS ok,
       coalesce(check_order = (SELECT min(check_order) FROM r WHERE orphan_rows > 0), false) AS first_failure
FROM r
