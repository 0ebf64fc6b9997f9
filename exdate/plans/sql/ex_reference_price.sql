SELECT ticker, trade_date, seq, prior_close,
       (prior_close - cash_per_10 / 10) / nullif(1 + shares_per_10 / 10, 0) AS reference_price
FROM ${plain_returns} JOIN ${roll_to_trading_day} USING (ticker, trade_date)
