SELECT sum(market_cap) AS value FROM loaded_prices
