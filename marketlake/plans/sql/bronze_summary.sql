-- continues market_steps.sql
,
pd AS (SELECT run_date, arg_min(collected_at, (off, page_id)) AS collected_at, CAST(sum(record_count) AS BIGINT) AS declared_count
       FROM counted GROUP BY run_date),
fr AS (SELECT run_date, arg_min({'n': name, 'p': current_price}, pos) AS f FROM raw GROUP BY run_date)
SELECT pd.run_date, collected_at, declared_count, f.n AS first_name, f.p AS first_price FROM pd LEFT JOIN fr USING (run_date)
