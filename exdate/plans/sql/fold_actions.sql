SELECT ticker, trade_date, n_actions, prior_close, prev_close
FROM ${adjusted_bars}
WHERE n_actions > 0
