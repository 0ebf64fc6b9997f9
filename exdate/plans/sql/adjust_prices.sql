SELECT ticker, trade_date, ordinal, close_price, n_actions, prev_close, true_pct, adj_factor
FROM ${adjusted_bars}
