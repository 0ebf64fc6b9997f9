SELECT ticker, trade_date, bar_id, close_price, n_actions, prev_close, true_pct, adj_factor
FROM ${adjusted_bars}
