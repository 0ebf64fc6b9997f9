SELECT ticker, trade_date, vendor_pct, true_pct FROM ${adjusted_bars}
