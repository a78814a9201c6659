-- continues market_steps.sql
SELECT run_date, failed_rule IS NULL AS accepted, failed_rule, rows_kept FROM report
