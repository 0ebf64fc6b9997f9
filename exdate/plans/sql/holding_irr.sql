WITH RECURSIVE trades AS (
    SELECT ticker, min(trade_date) AS buy_date, max(trade_date) AS sell_date,
           arg_min(close_price, trade_date) AS buy_price,
           arg_max(close_price, trade_date) AS sell_price
    FROM ${current_bars} WHERE close_price > 0
    GROUP BY ticker HAVING sell_date - buy_date >= 30
), payments AS (
    SELECT ticker, paid_on, multiple,
           cash / multiple * product(multiple) OVER (PARTITION BY ticker ORDER BY paid_on, seq)
               AS paid
    FROM ${payable_actions} JOIN trades USING (ticker)
    WHERE paid_on > buy_date AND paid_on <= sell_date
), holdings AS (
    SELECT trades.*, coalesce(product(multiple), 1) AS end_shares,
           coalesce(sum(paid), 0) AS cash_received
    FROM trades LEFT JOIN payments USING (ticker) GROUP BY ALL
), flows AS (
    SELECT ticker, list([paid / buy_price, (paid_on - buy_date) / 365]) AS flows
    FROM (
        SELECT ticker, paid_on, paid FROM payments
        UNION ALL SELECT ticker, sell_date, end_shares * sell_price FROM holdings
    ) JOIN trades USING (ticker)
    GROUP BY ticker
), brackets AS (
    SELECT ticker, flows, 0 AS step, 1e-9 AS low, 1e9 AS high FROM flows
    WHERE list_sum([f[1] / 1e-9 ** f[2] FOR f IN flows]) >= 1
      AND list_sum([f[1] / 1e9 ** f[2] FOR f IN flows]) <= 1
    UNION ALL
    SELECT ticker, flows, step + 1, if(too_low, g, low), if(too_low, high, g)
    FROM (
        SELECT *, list_sum([f[1] / g ** f[2] FOR f IN flows]) > 1 AS too_low
        FROM (SELECT *, sqrt(low * high) AS g FROM brackets WHERE step < 60)
    )
)
SELECT ticker, buy_date, sell_date, end_shares, cash_received, low AS annual_growth
FROM holdings LEFT JOIN (SELECT * FROM brackets WHERE step = 60) USING (ticker)
