SELECT ticker, trade_date, close_price * back_factor AS adj_close
FROM ${factored_bars}
WHERE close_price > 0
