SELECT sum(current_price) AS value FROM loaded_prices
