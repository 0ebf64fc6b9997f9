SELECT ticker, trade_date, ordinal, count(seq) AS n_actions,
       sum(cash_per_10) AS cash_per_10, sum(shares_per_10) AS shares_per_10
FROM ${plain_returns} LEFT JOIN ${roll_to_trading_day} USING (ticker, trade_date)
GROUP BY ALL
