-- continues market_steps.sql
SELECT run_date, coin_id, first_pos, f.n AS name, f.s AS symbol, copies FROM (
  SELECT run_date, id AS coin_id, min(pos) AS first_pos, arg_min({'n': name, 's': upper(regexp_replace(symbol, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))}, pos) AS f, count(*) AS copies
  FROM flagged WHERE kept GROUP BY run_date, id)
