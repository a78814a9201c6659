WITH deliveries AS (
  SELECT p.run_date, coalesce(p.page_offset, 0) AS page_offset, d.delivered_at, d.delivery_id,
         {'at': TRY_CAST(p.collected_at AS TIMESTAMPTZ), 'page': d.page_id} AS landing
  FROM page_deliveries d JOIN market_pages p USING (page_id)
),
held AS (
  SELECT *, max(landing) OVER (PARTITION BY run_date, page_offset ORDER BY delivered_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS holder
  FROM deliveries
)
SELECT run_date, count(*) AS deliveries, count(*) FILTER (WHERE holder IS NULL) AS landed, count(*) FILTER (WHERE landing > holder) AS replaced,
       count(*) FILTER (WHERE landing = holder) AS repeated, count(*) FILTER (WHERE landing < holder) AS ignored
FROM held GROUP BY run_date
