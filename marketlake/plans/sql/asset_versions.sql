-- continues market_steps.sql
,
named AS (
  SELECT coin_id, run_date, symbol, regexp_replace(name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name FROM silver
),
marked AS (
  SELECT *, CASE WHEN row_number() OVER days = 1 OR name <> lag(name) OVER days OR symbol <> lag(symbol) OVER days THEN 1 ELSE 0 END AS starts
  FROM named WINDOW days AS (PARTITION BY coin_id ORDER BY run_date)
),
numbered AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY coin_id ORDER BY run_date) AS INTEGER) AS version FROM marked)
SELECT coin_id, version, any_value(name) AS name, any_value(symbol) AS symbol, min(run_date) AS valid_from,
       lead(min(run_date)) OVER (PARTITION BY coin_id ORDER BY version) AS valid_to, count(*) AS days
FROM numbered GROUP BY coin_id, version
