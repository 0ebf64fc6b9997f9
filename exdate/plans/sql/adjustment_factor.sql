SELECT ticker, trade_date, adj_factor FROM ${adjusted_bars}
