-- continues market_steps.sql
SELECT run_date, rows_kept AS rows, not_empty, unique_ok, price_ok, cap_ok, rank_ok, silver_failed_rule AS failed_rule FROM report
