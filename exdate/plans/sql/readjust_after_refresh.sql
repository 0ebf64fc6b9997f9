SELECT ticker, trade_date, o.n_actions AS old_actions, n.n_actions AS new_actions,
       o.prev_close AS old_prev_close, n.prev_close AS new_prev_close,
       o.adj_factor AS old_factor, n.adj_factor AS new_factor
FROM ${adjust_prices} o JOIN ${adjusted_after_refresh} n USING (ticker, trade_date)
WHERE (o.prev_close IS NULL) != (n.prev_close IS NULL) OR abs(o.prev_close - n.prev_close) > 1e-9
   OR (o.adj_factor IS NULL) != (n.adj_factor IS NULL) OR abs(o.adj_factor - n.adj_factor) > 1e-9
