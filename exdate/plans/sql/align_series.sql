SELECT ticker, trade_date, raw_close, hfq_close, qfq_close FROM ${return_divergence}
