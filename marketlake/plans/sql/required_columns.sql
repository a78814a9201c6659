-- continues market_steps.sql
SELECT run_date, missing, len(missing) = 0 AS ok FROM report
