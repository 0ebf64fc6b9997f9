WITH steps AS (
    SELECT ticker, trade_date, list([cash_per_10, shares_per_10] ORDER BY seq) AS steps
    FROM ${roll_to_trading_day}
    GROUP BY ALL
), restated AS (
    SELECT b.*,
           coalesce(len(steps), 0) AS n_actions,
           list_reduce([[prior_close]] || coalesce(steps, []),
                       lambda p, s: [(p[1] - s[1] / 10) / nullif(1 + s[2] / 10, 0)])[1]
               AS prev_close
    FROM ${plain_returns} b LEFT JOIN steps USING (ticker, trade_date)
)
SELECT *,
       CASE WHEN n_actions > 0 THEN (close_price / nullif(prev_close, 0) - 1) * 100
            WHEN ordinal = 0 THEN vendor_pct
            ELSE simple_return * 100
       END AS true_pct,
       true_pct / 100 + 1 AS adj_factor
FROM restated
