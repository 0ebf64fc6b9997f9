WITH ends AS (
    SELECT ticker, max(trade_date) AS last_date,
           last(close_price ORDER BY trade_date) FILTER (close_price > 0) AS last_close
    FROM ${current_bars}
    GROUP BY ticker
), pending AS (
    SELECT * FROM ${default_amounts} JOIN ends USING (ticker)
    WHERE ex_date > last_date AND last_close IS NOT NULL
), due AS (
    SELECT d.ticker, d.ex_date, last_close, list([cash_per_10, shares_per_10] ORDER BY seq) AS steps
    FROM (SELECT DISTINCT ticker, ex_date FROM pending) d
    JOIN pending a ON a.ticker = d.ticker AND a.ex_date <= d.ex_date
    GROUP BY ALL
)
SELECT ticker, ex_date, last_close, len(steps) AS n_actions,
       list_reduce([[last_close]] || steps,
                   lambda p, s: [(p[1] - s[1] / 10) / nullif(1 + s[2] / 10, 0)])[1]
           AS reference_price
FROM due
