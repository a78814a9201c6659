-- continues market_steps.sql
SELECT i.coin_id, CAST(coalesce(m.category_key, 8) AS BIGINT) AS category_key, CAST(coalesce(m.platform_key, 9) AS BIGINT) AS platform_key,
       m.coin_id IS NOT NULL AS mapped
FROM (SELECT DISTINCT id AS coin_id FROM raw WHERE id IS NOT NULL) i LEFT JOIN asset_mapping m ON i.coin_id = m.coin_id
