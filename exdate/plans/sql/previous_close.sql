SELECT ticker, trade_date, close_price, prior_close FROM ${plain_returns}
