SELECT ticker, trade_date AS paid_on, seq, greatest(cash_per_10, 0) / 10 AS cash,
       1 + greatest(shares_per_10, 0) / 10 AS multiple
FROM ${roll_to_trading_day}
