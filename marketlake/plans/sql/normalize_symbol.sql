-- continues market_steps.sql
SELECT run_date, pos, id AS coin_id, symbol AS raw_symbol, upper(regexp_replace(symbol, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS symbol FROM flagged WHERE kept
