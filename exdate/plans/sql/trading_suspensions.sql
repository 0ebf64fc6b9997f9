WITH gaps AS (
    SELECT ticker, trade_date AS resume_date, lag(trade_date) OVER w AS last_date,
           day_no - lag(day_no) OVER w - 1 AS n_days_missed, adj_factor
    FROM ${adjust_prices} JOIN ${market_days} USING (trade_date)
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY n_days_missed > 0
)
SELECT * EXCLUDE (adj_factor),
       (SELECT count(*) FROM local_actions a
        WHERE a.ticker = g.ticker AND ex_date > last_date AND ex_date < resume_date)
           AS n_actions_inside,
       adj_factor AS resume_factor
FROM gaps g
