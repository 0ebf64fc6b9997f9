SELECT ticker, trade_date, raw_ret, hfq_ret, qfq_ret FROM ${return_divergence} WHERE detected
