-- continues market_steps.sql
SELECT * FROM raw
