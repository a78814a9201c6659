-- continues market_steps.sql
SELECT run_date, rows_in, rows_in - rows_kept AS rows_dropped, rows_kept FROM report
