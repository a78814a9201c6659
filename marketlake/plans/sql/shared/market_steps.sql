WITH counted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, coalesce(p.page_offset, 0) AS off,
           row_number() OVER (PARTITION BY p.run_date, coalesce(p.page_offset, 0)
                              ORDER BY TRY_CAST(p.collected_at AS TIMESTAMPTZ) DESC NULLS LAST, p.page_id DESC) AS rn
    FROM market_pages p) WHERE rn = 1
),
raw AS (
  SELECT c.run_date, CAST(c.off + r.idx AS BIGINT) AS pos, r.page_id,
         r.id, r.symbol, r.name, r.current_price, r.market_cap, r.market_cap_rank, r.total_volume, r.high_24h, r.low_24h, r.price_change_24h, r.price_change_percentage_24h, r.last_updated, r.absent_keys
  FROM market_records r JOIN counted c ON r.page_id = c.page_id
),
parsed AS (
  SELECT raw.*,
         CASE WHEN regexp_full_match(current_price, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-?Infinity') THEN TRY_CAST(current_price AS DOUBLE) END AS p_current_price,
         CASE WHEN regexp_full_match(market_cap, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-?Infinity') THEN TRY_CAST(market_cap AS DOUBLE) END AS p_market_cap,
         CASE WHEN regexp_full_match(market_cap_rank, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-?Infinity') THEN TRY_CAST(market_cap_rank AS DOUBLE) END AS p_market_cap_rank,
         CASE WHEN regexp_full_match(total_volume, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-?Infinity') THEN TRY_CAST(total_volume AS DOUBLE) END AS p_total_volume,
         CASE WHEN regexp_full_match(high_24h, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-?Infinity') THEN TRY_CAST(high_24h AS DOUBLE) END AS p_high_24h,
         CASE WHEN regexp_full_match(low_24h, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-?Infinity') THEN TRY_CAST(low_24h AS DOUBLE) END AS p_low_24h,
         CASE WHEN regexp_full_match(price_change_24h, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-?Infinity') THEN TRY_CAST(price_change_24h AS DOUBLE) END AS p_price_change_24h,
         CASE WHEN regexp_full_match(price_change_percentage_24h, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-?Infinity') THEN TRY_CAST(price_change_percentage_24h AS DOUBLE) END AS p_price_change_pct_24h,
         CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})') THEN TRY_CAST(last_updated AS TIMESTAMPTZ) END AS p_ts
  FROM raw
),
flagged AS (
  SELECT *, (id IS NOT NULL AND p_current_price IS NOT NULL AND p_market_cap IS NOT NULL) AS kept FROM parsed
),
per_day AS (
  SELECT run_date, count(*) AS rows_in, count_if(kept) AS rows_kept,
         bool_or(NOT coalesce(list_contains(absent_keys, 'id'), false)) AS has_id,
         bool_or(NOT coalesce(list_contains(absent_keys, 'symbol'), false)) AS has_symbol,
         bool_or(NOT coalesce(list_contains(absent_keys, 'name'), false)) AS has_name,
         bool_or(NOT coalesce(list_contains(absent_keys, 'current_price'), false)) AS has_current_price,
         bool_or(NOT coalesce(list_contains(absent_keys, 'market_cap'), false)) AS has_market_cap,
         bool_or(NOT coalesce(list_contains(absent_keys, 'market_cap_rank'), false)) AS has_market_cap_rank,
         bool_or(NOT coalesce(list_contains(absent_keys, 'total_volume'), false)) AS has_total_volume,
         bool_or(NOT coalesce(list_contains(absent_keys, 'high_24h'), false)) AS has_high_24h,
         bool_or(NOT coalesce(list_contains(absent_keys, 'low_24h'), false)) AS has_low_24h,
         bool_or(NOT coalesce(list_contains(absent_keys, 'price_change_24h'), false)) AS has_price_change_24h,
         bool_or(NOT coalesce(list_contains(absent_keys, 'price_change_percentage_24h'), false)) AS has_price_change_percentage_24h,
         bool_or(NOT coalesce(list_contains(absent_keys, 'last_updated'), false)) AS has_last_updated,
         bool_or(kept AND last_updated IS NOT NULL AND p_ts IS NULL) AS bad_ts,
         bool_or(kept AND NOT (p_current_price > 0)) AS bad_price,
         bool_or(kept AND p_market_cap < 0) AS bad_cap,
         bool_or(kept AND p_market_cap_rank IS NULL) AS no_rank,
         bool_or(kept AND (name IS NULL OR symbol IS NULL OR last_updated IS NULL)) AS null_text
  FROM flagged GROUP BY run_date
),
dups AS (
  SELECT run_date, max(c) > 1 AS dup FROM (SELECT run_date, id, count(*) AS c FROM flagged WHERE kept GROUP BY run_date, id) GROUP BY run_date
),
checks AS (
  SELECT d.run_date,
         list_filter([CASE WHEN NOT coalesce(has_id, false) THEN 'id' END, CASE WHEN NOT coalesce(has_symbol, false) THEN 'symbol' END, CASE WHEN NOT coalesce(has_name, false) THEN 'name' END, CASE WHEN NOT coalesce(has_current_price, false) THEN 'current_price' END, CASE WHEN NOT coalesce(has_market_cap, false) THEN 'market_cap' END, CASE WHEN NOT coalesce(has_market_cap_rank, false) THEN 'market_cap_rank' END, CASE WHEN NOT coalesce(has_total_volume, false) THEN 'total_volume' END, CASE WHEN NOT coalesce(has_high_24h, false) THEN 'high_24h' END, CASE WHEN NOT coalesce(has_low_24h, false) THEN 'low_24h' END, CASE WHEN NOT coalesce(has_price_change_24h, false) THEN 'price_change_24h' END, CASE WHEN NOT coalesce(has_price_change_percentage_24h, false) THEN 'price_change_percentage_24h' END, CASE WHEN NOT coalesce(has_last_updated, false) THEN 'last_updated' END], lambda x: x IS NOT NULL) AS missing,
         CAST(coalesce(rows_in, 0) AS BIGINT) AS rows_in,
         CAST(coalesce(rows_kept, 0) AS BIGINT) AS rows_kept,
         coalesce(rows_kept, 0) > 0 AS not_empty,
         NOT coalesce(dup, false) AS unique_ok,
         NOT coalesce(bad_price, false) AS price_ok,
         NOT coalesce(bad_cap, false) AS cap_ok,
         NOT coalesce(no_rank, false) AS rank_ok,
         NOT coalesce(bad_ts, false) AS timestamps_ok,
         NOT coalesce(null_text, false) AS text_ok
  FROM (SELECT DISTINCT run_date FROM counted) d
  LEFT JOIN per_day USING (run_date) LEFT JOIN dups USING (run_date)
),
report AS (
  SELECT *,
         CASE WHEN NOT not_empty THEN 'empty' WHEN NOT unique_ok THEN 'duplicate_coin_id'
              WHEN NOT price_ok THEN 'price_not_positive' WHEN NOT cap_ok THEN 'market_cap_negative'
              WHEN NOT rank_ok THEN 'rank_missing' END AS silver_failed_rule,
         CASE WHEN len(missing) > 0 THEN 'missing_columns' WHEN NOT timestamps_ok THEN 'bad_timestamp'
              WHEN NOT not_empty THEN 'empty' WHEN NOT unique_ok THEN 'duplicate_coin_id'
              WHEN NOT price_ok THEN 'price_not_positive' WHEN NOT cap_ok THEN 'market_cap_negative'
              WHEN NOT rank_ok THEN 'rank_missing' WHEN NOT text_ok THEN 'null_text' END AS failed_rule
  FROM checks
),
silver AS (
  SELECT f.run_date, f.pos, f.id AS coin_id, upper(regexp_replace(f.symbol, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS symbol, f.name,
         f.p_current_price AS current_price, f.p_market_cap AS market_cap, f.p_market_cap_rank AS market_cap_rank, f.p_total_volume AS total_volume, f.p_high_24h AS high_24h, f.p_low_24h AS low_24h, f.p_price_change_24h AS price_change_24h, f.p_price_change_pct_24h AS price_change_pct_24h,
         CAST(f.p_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS collected_at
  FROM flagged f JOIN report r ON f.run_date = r.run_date
  WHERE f.kept AND r.failed_rule IS NULL
),
dimc AS (
  SELECT s.run_date, CAST(row_number() OVER (PARTITION BY s.run_date ORDER BY s.pos) AS BIGINT) AS crypto_key,
         s.coin_id, s.name, s.symbol,
         CAST(coalesce(m.category_key, 8) AS BIGINT) AS category_key,
         CAST(coalesce(m.platform_key, 9) AS BIGINT) AS platform_key
  FROM silver s LEFT JOIN asset_mapping m ON s.coin_id = m.coin_id
),
fact AS (
  SELECT s.run_date, d.crypto_key * 100000000 + CAST(strftime(CAST(s.collected_at AS DATE), '%Y%m%d') AS BIGINT) AS fact_id, d.crypto_key,
         CAST(strftime(CAST(s.collected_at AS DATE), '%Y%m%d') AS BIGINT) AS date_key, d.category_key, d.platform_key,
         s.current_price, s.high_24h, s.low_24h, s.price_change_24h, s.price_change_pct_24h, s.total_volume, s.market_cap,
         TRY_CAST(trunc(s.market_cap_rank) AS BIGINT) AS market_cap_rank, d.coin_id
  FROM silver s JOIN dimc d ON s.run_date = d.run_date AND s.coin_id = d.coin_id
),
held AS (SELECT DISTINCT date_key FROM loaded_prices),
fresh AS (SELECT * FROM fact WHERE date_key NOT IN (SELECT date_key FROM held)),
earliest AS (SELECT date_key, min(run_date) AS run_date FROM fresh GROUP BY date_key),
chosen AS (SELECT fresh.* FROM fresh JOIN earliest ON fresh.date_key = earliest.date_key AND fresh.run_date = earliest.run_date),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY run_date, crypto_key) AS rn FROM dimc) WHERE rn = 1
),
new_assets AS (
  SELECT (SELECT coalesce(max(crypto_key), 0) FROM loaded_assets)
           + row_number() OVER (ORDER BY run_date, crypto_key) AS crypto_key,
         coin_id, name, symbol, category_key, platform_key, crypto_key AS batch_key, run_date
  FROM firsts WHERE coin_id NOT IN (SELECT coin_id FROM loaded_assets)
),
assets AS (
  SELECT crypto_key, coin_id FROM loaded_assets
  UNION ALL SELECT CAST(crypto_key AS BIGINT), coin_id FROM new_assets
),
appended AS (
  SELECT a.crypto_key * 100000000 + c.date_key AS fact_id, a.crypto_key, c.date_key, c.category_key, c.platform_key,
         CASE WHEN (c.current_price IS NOT NULL AND NOT isnan(c.current_price) AND NOT isinf(c.current_price)) THEN c.current_price ELSE 0.0 END AS current_price, CASE WHEN (c.high_24h IS NOT NULL AND NOT isnan(c.high_24h) AND NOT isinf(c.high_24h)) THEN c.high_24h ELSE CASE WHEN (c.current_price IS NOT NULL AND NOT isnan(c.current_price) AND NOT isinf(c.current_price)) THEN c.current_price ELSE 0.0 END END AS high_24h, CASE WHEN (c.low_24h IS NOT NULL AND NOT isnan(c.low_24h) AND NOT isinf(c.low_24h)) THEN c.low_24h ELSE CASE WHEN (c.current_price IS NOT NULL AND NOT isnan(c.current_price) AND NOT isinf(c.current_price)) THEN c.current_price ELSE 0.0 END END AS low_24h, CASE WHEN (c.price_change_24h IS NOT NULL AND NOT isnan(c.price_change_24h) AND NOT isinf(c.price_change_24h)) THEN c.price_change_24h ELSE 0.0 END AS price_change_24h, CASE WHEN (c.price_change_pct_24h IS NOT NULL AND NOT isnan(c.price_change_pct_24h) AND NOT isinf(c.price_change_pct_24h)) THEN c.price_change_pct_24h ELSE 0.0 END AS price_change_pct_24h, CASE WHEN (c.total_volume IS NOT NULL AND NOT isnan(c.total_volume) AND NOT isinf(c.total_volume)) THEN c.total_volume ELSE 0.0 END AS total_volume, CASE WHEN (c.market_cap IS NOT NULL AND NOT isnan(c.market_cap) AND NOT isinf(c.market_cap)) THEN c.market_cap ELSE 0.0 END AS market_cap, coalesce(c.market_cap_rank, 0) AS market_cap_rank
  FROM chosen c JOIN assets a ON c.coin_id = a.coin_id
)
