SELECT * FROM ${adjust_prices} JOIN ${recorded_divergence} USING (ticker, trade_date)
