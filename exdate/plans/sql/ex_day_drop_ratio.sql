WITH points AS (
    SELECT year(trade_date)::INT AS ex_year, cash_per_10 / 10 / prior_close AS x,
           1 - close_price / prior_close AS y
    FROM ${adjusted_bars} JOIN ${roll_to_trading_day} USING (ticker, trade_date)
    WHERE n_actions = 1 AND shares_per_10 = 0 AND close_price > 0 AND prior_close > 0
      AND x > 0 AND x < 1
), fitted AS (
    SELECT *, sum(x * y) OVER w / sum(x * x) OVER w AS drop_ratio
    FROM points WINDOW w AS (PARTITION BY ex_year)
)
SELECT ex_year, count(*) AS n_events, avg(x) AS mean_yield, avg(y) AS mean_drop, drop_ratio,
       sqrt(sum((y - drop_ratio * x) ** 2) / nullif(count(*) - 1, 0) / sum(x * x)) AS std_error
FROM fitted
GROUP BY ex_year, drop_ratio
