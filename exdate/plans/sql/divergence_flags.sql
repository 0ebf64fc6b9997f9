SELECT ticker, trade_date, hfq_flag, qfq_flag FROM ${return_divergence}
