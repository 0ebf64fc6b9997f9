WITH RECURSIVE steps AS (
    SELECT a.*, b.prior_close,
           row_number() OVER (PARTITION BY ticker, trade_date ORDER BY seq) AS step_no
    FROM ${roll_to_trading_day} a JOIN ${plain_returns} b USING (ticker, trade_date)
), ledger AS (
    SELECT ticker, seq, trade_date, step_no, cash_per_10, shares_per_10,
           prior_close AS price_before,
           (prior_close - cash_per_10 / 10) / nullif(1 + shares_per_10 / 10, 0) AS price_after
    FROM steps WHERE step_no = 1
    UNION ALL
    SELECT s.ticker, s.seq, s.trade_date, s.step_no, s.cash_per_10, s.shares_per_10, l.price_after,
           (l.price_after - s.cash_per_10 / 10) / nullif(1 + s.shares_per_10 / 10, 0)
    FROM ledger l JOIN steps s
        ON s.ticker = l.ticker AND s.trade_date = l.trade_date AND s.step_no = l.step_no + 1
)
SELECT * FROM ledger
