WITH taken AS (
    SELECT b.ticker, trade_date, close_price, cash,
           cash / product(multiple) OVER (
               PARTITION BY b.ticker, trade_date ORDER BY paid_on DESC, seq DESC) AS per_share
    FROM ${current_bars} b
    LEFT JOIN ${payable_actions} a ON a.ticker = b.ticker AND trade_date - paid_on BETWEEN 0 AND 364
)
SELECT ticker, trade_date, count(*) FILTER (cash > 0) AS n_payments,
       coalesce(sum(per_share), 0) AS trailing_cash,
       CASE WHEN close_price > 0 THEN trailing_cash / close_price END AS dividend_yield
FROM taken
GROUP BY ticker, trade_date, close_price
