SELECT series, ticker, trade_date, bar_id, close_price, loaded_at, first_loaded_at
FROM ${current_series}
