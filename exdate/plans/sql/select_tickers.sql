SELECT ticker, trade_date, bar_id, close_price
FROM ${current_bars} SEMI JOIN ticker_lists USING (ticker)
