WITH several AS (
    SELECT ticker, trade_date, sum(cash_per_10) AS cash, sum(shares_per_10) AS shares,
           list([cash_per_10, shares_per_10] ORDER BY ex_date, seq) AS steps
    FROM ${roll_to_trading_day}
    GROUP BY ALL HAVING count(*) > 1
)
SELECT ticker, trade_date, n_actions, prev_close AS stored_order_price,
       list_reduce([[prior_close]] || steps,
                   lambda p, s: [(p[1] - s[1] / 10) / nullif(1 + s[2] / 10, 0)])[1]
           AS date_order_price,
       (prior_close - cash / 10) / nullif(1 + shares / 10, 0) AS combined_price,
       coalesce(abs(stored_order_price - date_order_price) > 1e-9, false) AS order_matters
FROM several JOIN ${adjusted_bars} USING (ticker, trade_date)
