SELECT ticker, trade_date, close_price, adj_factor,
       CASE WHEN count(*) OVER later = count(nullif(adj_factor, 0)) OVER later
            THEN first_value(close_price) OVER (PARTITION BY ticker ORDER BY trade_date DESC)
                 / coalesce(product(adj_factor) OVER later, 1)
       END AS qfq_close
FROM ${adjust_prices}
WINDOW later AS (
    PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
