SELECT ticker, trade_date, simple_return FROM ${plain_returns}
