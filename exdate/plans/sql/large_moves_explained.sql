SELECT ticker, trade_date, close_price / lag(close_price) OVER w AS raw_ratio, adj_factor,
       CASE WHEN n_actions > 0 AND adj_factor BETWEEN 8e-1 AND 1.25 THEN 'recorded_action'
            WHEN lead(close_price) OVER w / lag(close_price) OVER w BETWEEN 8e-1 AND 1.25
                THEN 'spike'
            WHEN close_price / lag(close_price, 2) OVER w BETWEEN 8e-1 AND 1.25 THEN 'spike_end'
            ELSE 'unexplained'
       END AS cause
FROM ${adjust_prices}
WHERE close_price > 0
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY raw_ratio NOT BETWEEN 8e-1 AND 1.25
